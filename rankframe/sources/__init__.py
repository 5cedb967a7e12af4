"""Readers and writers: Parquet tables with declared schemas, raw text feeds,
CSV feature and ranking files, and the sinks the jobs write to."""
