"""Deal rows among tasks by key."""

from __future__ import annotations

from pyspark.sql import DataFrame


def deal(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of each key in one partition.

    The number of partitions is that of the session's shuffles. It is fixed, so adaptive
    execution does not join them into fewer, larger ones before a step that needs memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
