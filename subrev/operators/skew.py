"""Joins that split hot keys off before shuffling.

One subscription (a reseller's) can carry a large share of all payments. In a
shuffled join every row of that key lands in one task. ``split_hot_join`` finds
the hot keys from a uniform sample of the large side, joins their rows against
a broadcast copy of the matching dimension rows (whose size is checked), joins
everything else with an ordinary shuffle, and unions the two parts. Nothing is
dropped or capped: each large-side row goes through exactly one of the parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subrev.operators.lookup import fits_broadcast

# A key is hot when it holds at least this share of the sampled large side.
HOT_SHARE = 0.01
# Rows sampled from the large side to find hot keys.
HOT_SAMPLE_ROWS = 100_000


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE, sample_rows: int = HOT_SAMPLE_ROWS,
             seed: int = 29) -> DataFrame:
    """Keys holding at least ``share`` of a uniform sample of ``df`` (at most 1 / share keys)."""
    n = df.count()
    if n == 0:
        return df.sparkSession.createDataFrame([], df.select(key).schema)
    fraction = min(1.0, sample_rows / n)
    sample = df.select(key).filter(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    limit = max(1, int(1 / share))
    return (sample.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
            .filter(F.col("_c") >= F.lit(share * n * fraction))
            .orderBy(F.col("_c").desc()).limit(limit).select(key))


def split_hot_join(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                   share: float = HOT_SHARE, key_source: DataFrame | None = None) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` joined by broadcast.

    ``how`` is 'inner' or 'left'. The hot keys (at most 1 / share of them) are
    fixed as literals, so both parts see the same split even if a part is
    recomputed. ``key_source`` is a cheaper upstream table with the same key
    distribution (for example the raw table ``big`` was cleaned from) to sample
    instead of ``big``. When the small side's rows for the hot keys are not
    provably small, the plain join is returned and adaptive execution splits
    the skewed partition instead.
    """
    source = key_source if key_source is not None else big
    keys = [r[0] for r in hot_keys(source.select(key), key, share).collect()]
    if not keys:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(keys)
    small_hot = small.filter(is_hot)
    if not fits_broadcast(small_hot):
        return big.join(small, key, how)
    hot_part = big.filter(is_hot).join(F.broadcast(small_hot), key, how)
    cold = F.col(key).isNull() | ~is_hot
    cold_part = big.filter(cold).join(small.filter(cold), key, how)
    return hot_part.unionByName(cold_part)
