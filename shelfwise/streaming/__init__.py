"""Structured Streaming jobs over landed feeds.

Each job reads a landed table as a file stream, keeps its progress in a
checkpoint below the shared folder, and folds every micro-batch into stored
state with an idempotent, order-independent merge (the greatest row per key
under a fixed ranking wins), so replaying a batch after a failure or
splitting the input differently gives the same final table.
"""
