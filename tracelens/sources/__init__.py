"""Readers and writers: Parquet tables, headerless CSV shards, raw shard lines, job storage."""
