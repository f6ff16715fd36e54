"""Python routines with no Spark built-in equivalent. Each processes one page, URL or series."""
