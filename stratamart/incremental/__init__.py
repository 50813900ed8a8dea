"""Incremental merges of daily extracts into stored tables. Every merge is safe to retry."""
