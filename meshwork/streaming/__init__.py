"""Structured Streaming and incremental jobs over arriving files.

Sources are folders that receive files over time (Parquet rows of follows,
points or landed lines).  Each job keeps its progress in a checkpoint folder,
so a stopped job restarts where it left off; output rows belong to a
micro-batch, so a batch replayed after a restart never changes a table twice.
"""
