"""Session settings the loads rely on, and the shared folder for checkpoints and state.

Checkpoints, streaming progress and intermediate tables go to the folder the cluster names in
``spark.checkpoint.dir`` (a shared, fault-tolerant file system on a real cluster). The folder is
read from the session; only when it is unset (local tests) does :func:`shared_dir` fall back to a
folder under the session's warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.bucketing.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Turn on adaptive execution (partition coalescing, skew-join splitting)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder named by ``spark.checkpoint.dir``, set up for ``checkpoint()``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        wh = spark.conf.get("spark.sql.warehouse.dir")
        d = wh.rstrip("/") + "/_starmart_checkpoints"
        spark.conf.set("spark.checkpoint.dir", d)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new sub-folder of the shared folder for one run of ``purpose``."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"
