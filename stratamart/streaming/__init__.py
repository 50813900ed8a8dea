"""Structured Streaming jobs that incrementally update tables as files arrive.

Late data must never be dropped, so no watermarks are used. Each job keeps its state in its output
table, which is persisted like any other table and can be read by ordinary batch queries.
"""
