"""Reusable DataFrame operators: deduplication, incremental upsert, data checks
and time-ordered joins."""
