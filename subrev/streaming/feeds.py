"""Streaming readers for the append-only feeds and a per-batch output log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from subrev.sources.publish import committed_versions, current_path, publish


def feed(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A Parquet feed folder read as a stream, oldest files first.

    Producers append files in arrival order; ``files_per_batch`` bounds the
    size of each micro-batch.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").option("recursiveFileLookup", "true").parquet(path))


def run_id(spark: SparkSession) -> str:
    """The id of the stream whose micro-batch is being handled; it lasts as long as its progress folder."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def write_batch(df: DataFrame, root: str, run: str, batch_id: int) -> None:
    """Record one micro-batch's output; a replayed batch keeps its first committed output.

    Batch numbers begin anew with new progress, so they count only within their run.
    """
    publish(df, f"{root}/{run}.{batch_id:012d}", "0")


def committed_batches(spark: SparkSession, root: str) -> list[tuple[str, int, str]]:
    """Run, number and folder of every committed micro-batch."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        run, _, number = name.rpartition(".")
        if run and committed_versions(spark, f"{root}/{name}"):
            out.append((run, int(number), current_path(spark, f"{root}/{name}")))
    return sorted(out)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Union of the committed batch outputs."""
    paths = [path for _, _, path in committed_batches(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
