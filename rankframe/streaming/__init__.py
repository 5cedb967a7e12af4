"""Structured Streaming jobs over the reading feed, and the incremental batch job.

The feed is a folder of Parquet files that land in arrival (``ingest_ts``) order.
Each job keeps its progress and state in a checkpoint folder, so a stopped job
restarts where it left off without counting a micro-batch twice.
"""
