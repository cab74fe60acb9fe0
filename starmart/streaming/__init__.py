"""Structured Streaming jobs over arriving raw log lines.

The source is any streaming DataFrame with ``log_file, line_no, arrived_at, line`` (a folder of
landed Parquet or JSON files, a message bus, ...); :func:`starmart.streaming.ingest.landing_stream`
reads a landing folder one file per trigger, in arrival order. Every job de-duplicates file lines
with streaming state, writes through an exactly-once sink (the file sink, or ``foreachBatch``
writing one folder per batch id, overwritten on replay) and keeps its progress in a checkpoint
folder, so it can be stopped and restarted at any point.
"""
