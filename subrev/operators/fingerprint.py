"""Compare whole tables without shuffling or sorting their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fingerprint(df: DataFrame) -> tuple:
    """Row count and two sums of 64-bit row hashes.

    Tables with the same column types have equal fingerprints if they hold the same rows equally often, in any
    order; NULLs are equal. For other rows, all three agree by accident about once in 2**128 comparisons.
    """
    cells = [part for name in df.columns for part in (F.col(f"`{name}`").isNull(), F.col(f"`{name}`"))]
    sums = [F.coalesce(F.sum(F.xxhash64(F.lit(start), *cells).cast("decimal(20,0)")), F.lit(0)) for start in (1, 2)]
    return tuple(df.agg(F.count("*"), *sums).first())
