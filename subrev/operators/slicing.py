"""Measures of a fact table sliced by attributes of a dimension, without fan-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sliced_measures(fact: DataFrame, dim: DataFrame, key: str, by: Sequence[str],
                    measures: dict[str, Column]) -> DataFrame:
    """Aggregate ``measures`` over ``fact`` grouped by dimension attributes ``by``.

    The dimension is reduced to one row per ``key`` first (its attributes must
    be functionally dependent on the key), so a fact row is counted once even
    when the dimension holds repeated keys.
    """
    attrs = dim.groupBy(key).agg(*[F.first(c, ignorenulls=False).alias(c) for c in by])
    joined = fact.join(attrs, key, "inner")
    return joined.groupBy(*by).agg(*[expr.alias(name) for name, expr in measures.items()])
