"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet dataset per input table
(``play_log.parquet``, ``song_catalog.parquet``, ``log_lines.parquet``, ``song_files.parquet``,
``ingest_ledger.parquet``, ``user_snapshot.parquet``). Jobs that write tables use the session's
catalog (``spark.sql.warehouse.dir``) and, for checkpoints and streaming state, the folder named
by ``spark.checkpoint.dir``.
"""
