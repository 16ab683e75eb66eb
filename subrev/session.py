"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "subrev",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session tuned for the revenue models.

    Adaptive execution stays on so shuffle partitions are coalesced to what the
    data needs, skewed join partitions (one reseller subscription carries a large
    share of all payments) are split at run time, and joins are re-planned from
    real sizes. The UI is off: batch jobs do not need a web server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session.

    On a cluster this is the shared ``spark.checkpoint.dir``. Only a ``local``
    master, where every task sees the same disk, may go without: it gets a
    private folder. A cluster session without the setting is an error.
    """
    context = spark.sparkContext
    base = context.getCheckpointDir()
    if base:
        return base
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="subrev-")
    context.setCheckpointDir(base)
    return context.getCheckpointDir() or base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder, for lineage cuts, stream
    progress and published tables. It is made through Hadoop's file system, so
    it works on any store that Spark can write."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return path.toString()
