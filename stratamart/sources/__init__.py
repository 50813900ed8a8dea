"""Extract readers and crash-safe table storage."""
