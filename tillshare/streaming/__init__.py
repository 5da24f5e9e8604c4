"""Structured Streaming jobs over receipt lines arriving as Parquet files.

Every query keeps its progress in a checkpoint folder and writes through sinks that are
safe to replay, so a stopped query restarts where it left off without losing or double
counting lines.
"""
