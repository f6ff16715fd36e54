"""Incremental jobs that keep stored tables in sync with a stream."""
