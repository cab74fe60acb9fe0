"""starmart: turn music-service activity logs and song metadata into a star schema with Spark.

The library is a set of functions from DataFrames to DataFrames, with reading and writing
kept at the edges:

* ``starmart.sources``   read event logs, raw log lines, song files and stored tables
* ``starmart.functions`` column expressions (UTC calendar fields, title normalisation, JSON checks)
* ``starmart.operators`` staging, the fact join, dimensions, checks, sessions and reports
* ``starmart.plans``     end-to-end loads: build, append, merge, export, resumable ingest
* ``starmart.streaming`` Structured Streaming versions of the ingest and the live reports
* ``starmart.jobs``      one function per named job, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the few pandas UDF bodies by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
