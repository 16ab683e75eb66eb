"""Data-quality checks. Each returns its violations, so an empty result is a pass.

Every check is an aggregation: repeated keys are counted with a partial
(map-side) aggregation, and child keys meet the parent keys as one row per value,
so a hot key never travels as many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subrev.functions import clean_lower


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values held by more than one row, with their row counts."""
    return (df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1))


def count_nulls(df: DataFrame, column: str) -> DataFrame:
    """One row with the number of rows where ``column`` is NULL."""
    return df.agg(F.count(F.when(F.col(column).isNull(), 1)).alias("null_rows"))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, accepted: Sequence[str],
                          normalize=clean_lower) -> DataFrame:
    """Normalized non-NULL values outside ``accepted``, with their row counts."""
    value = normalize(column)
    return (df.select(value.alias("value")).filter(F.col("value").isNotNull() & ~F.col("value").isin(*accepted))
            .groupBy("value").agg(F.count(F.lit(1)).alias("n_rows")))


def check_relationships(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-NULL foreign-key values with no parent row, with the child rows holding them.

    Keys of both sides are counted together, so nothing is sorted and each value is held once.
    """
    held = child.select(F.col(fk).alias("key_value"), F.lit(1).alias("_child"))
    known = parent.select(F.col(pk).alias("key_value"), F.lit(0).alias("_child"))
    counts = held.unionByName(known).filter(F.col("key_value").isNotNull()).groupBy("key_value").agg(
        F.sum("_child").alias("n_rows"), F.min("_child").alias("_orphan"))
    return counts.filter(F.col("_orphan") == 1).drop("_orphan")


def not_in(values: Sequence[str], column: Column) -> Column:
    """True when ``column`` is NULL or outside ``values``."""
    return F.coalesce(~column.isin(*values), F.lit(True))
