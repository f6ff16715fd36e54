"""Text corpus preparation for language model training: ingest, filter, deduplicate, tokenize."""
