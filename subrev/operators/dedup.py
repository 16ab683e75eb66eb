"""Keep one row per key by an explicit ordering.

``first_per_key`` keeps whole rows: ``row_number() = 1``. Rows are dealt by key
before any of them is sorted, so a task sorts its share of the table and no more.
Rows without a key form one group, which may be any part of the table: there Spark
keeps the first row of every map task, so the group never lands whole in one task.

``first_values_per_key`` takes a few values of the first row as an aggregate and
returns the grouping column itself, so Spark can drop the step from plans that
do not use the values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from subrev.operators.dealing import deal


def ordering_key(df: DataFrame, order: Sequence[tuple[str, bool]]) -> list[Column]:
    """Struct fields that sort like ``ORDER BY`` with NULLs last.

    ``order`` holds (column, descending) pairs. Each column is preceded by an
    is-NULL flag, so NULLs sort after every value in both directions. Dates and
    numbers can descend.
    """
    fields = []
    for i, (name, desc) in enumerate(order):
        value = F.unix_date(name) if desc and isinstance(df.schema[name].dataType, DateType) else F.col(name)
        fields.append(F.col(name).isNull().alias(f"n{i}"))
        fields.append((-value if desc else value).alias(f"v{i}"))
    return fields


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]]) -> DataFrame:
    """The first row of each key group under ``order``, NULLs last; all columns of ``df`` kept.

    Rows tied on the whole ordering are told apart by the remaining columns, so
    the result is deterministic; exact copies collapse to one row.
    """
    named = [*keys, *(name for name, _ in order)]
    by = [F.desc_nulls_last(name) if desc else F.asc_nulls_last(name) for name, desc in order]
    by += [F.asc_nulls_last(name) for name in df.columns if name not in named]
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*by))

    def first(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_position", position).where("_position = 1").drop("_position")

    no_key = reduce(or_, [F.col(name).isNull() for name in keys])
    return first(deal(df.where(~no_key), *keys)).unionByName(first(df.where(no_key)))


def first_values_per_key(df: DataFrame, key: str, order: Sequence[tuple[str, bool]], values: Sequence[str]) -> DataFrame:
    """``key`` and ``values`` of each key's first row under ``order``, NULLs last."""
    best = F.min(F.struct(*ordering_key(df, order), F.struct(*values).alias("row"))).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.row.{v}").alias(v) for v in values])
