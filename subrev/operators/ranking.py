"""Global positions in a total order without funnelling rows through one task.

``rank_descending`` gives every row its 1-based position in a descending order
and the running sum of a measure up to it. Rows are range-partitioned on the
order key (a distributed sort) and written once, so every later step sees the same
partitions; equal values are spread over several. Each partition numbers its own rows, and the
per-partition counts and sums (one row per partition, so their size is bounded
by the partition count) become offsets added to the local positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subrev.session import ensure_checkpoint_dir


def rank_descending(df: DataFrame, value: str, partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1..N, descending by ``value``) and ``running_total`` of ``value``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    ordered = df.withColumn("_tie", F.rand(17)).repartitionByRange(n, F.col(value).desc(), "_tie").withColumn(
        "_pid", F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy("_pid").orderBy(F.col(value).desc())
    local = ordered.select(
        "*", F.row_number().over(local_w).alias("_local_pos"),
        F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_local_sum"))
    per_part = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
                              F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off_s"))
    joined = local.join(F.broadcast(offsets), "_pid")
    return joined.select(
        *df.columns, (F.col("_off_n") + F.col("_local_pos")).alias("position"),
        (F.col("_off_s") + F.col("_local_sum")).alias("running_total"))


def max_before(df: DataFrame, order: str, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over rows whose ``order`` is strictly smaller.

    Rows are first reduced to one per distinct ``order`` value, then
    range-partitioned on it; each partition takes an exclusive running maximum
    and adds the maximum of all earlier partitions (one row per partition).
    The result is joined back to every row of ``df`` on ``order``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    points = df.groupBy(order).agg(F.max(value).alias("_m"))
    ensure_checkpoint_dir(spark)
    ordered = points.repartitionByRange(n, F.col(order)).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.select(order, "_pid", "_m", F.max("_m").over(local_w).alias("_local"))
    per_part = local.groupBy("_pid").agg(F.max("_m").alias("_pm"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", F.max("_pm").over(earlier).alias("_off"))
    prefix = local.join(F.broadcast(offsets), "_pid").select(order, F.greatest("_local", "_off").alias(out))
    return df.join(prefix, order, "left")
