"""Structured Streaming jobs.

Changes may arrive days late and must still be processed, so no job sets a watermark. State that would grow unbounded
is kept in the output tables instead. Spark replays the last micro-batch after a restart; each job achieves
exactly-once results either by writing idempotently or by committing the batch ID atomically with the rows.

Each module builds stream writers from streaming DataFrames of any source. ``jobs`` runs them on Parquet folders.
"""
