"""Structured Streaming versions of the jobs, which update tables incrementally as files land.

Snapshots can arrive months late and must never be dropped, so watermarks cannot be used to evict
state. Unbounded state, such as the rows used for deduplication, is therefore persisted in tables
that each micro-batch reads selectively.
"""
