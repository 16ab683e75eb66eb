"""Sharding into equally large pieces with sampled splitters.

Records are ordered by a position made from the hash of their text and of their
id, so equal texts lie side by side and a very common text can still be cut.
A size-weighted sample gives splitters at its quantiles; they cut the positions
into many ranges, whose true sizes are then added up. Shard borders fall on true
sizes: a range that runs over a border is subdivided at the record that crosses
it. Within a shard, records have gapless slots in order of position.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_BYTES = 16  # what a record takes besides its text
RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 8
HALF = 1 << 26  # positions are whole numbers that a double holds exactly


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 16), ``shard`` and ``slot``.

    Shard sizes differ from an equal share by at most one record. A NULL text has
    no bytes. Rows are kept as they are, repeated rows and NULL ids included;
    input columns with these names are replaced. An empty table stays empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    tie = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    placed = docs.drop("shard", "slot").withColumn("size", F.octet_length(body).cast("long") + RECORD_BYTES).withColumn(
        "_position", (F.pmod(F.xxhash64(body), F.lit(HALF)) * HALF + F.pmod(F.xxhash64(tie), F.lit(HALF))).cast("double"))

    # The rows of smallest -ln(u) / size are a sample weighted by size.
    chance = (F.pmod(F.xxhash64("_position", F.lit("sample")), F.lit(1 << 40)) + 1) / float((1 << 40) + 1)
    ranges = shards * RANGES_PER_SHARD
    drawn = sorted(r[0] for r in placed.select("_position", (-F.ln(chance) / F.col("size")).alias("key"))
                   .orderBy("key", "_position").limit(ranges * SAMPLES_PER_RANGE).select("_position").collect())
    quantiles = sorted({drawn[i * len(drawn) // ranges] for i in range(1, ranges)}) if drawn else []
    splits = [float("-inf"), *quantiles, float("inf")] if quantiles else [float("-inf"), 0.0, float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_position", outputCol="_range").transform(
        placed.drop("_range")).withColumn("_range", F.col("_range").cast("int"))

    # One row per range: a bounded number, whatever the number of records.
    held = {r[0]: (r[1], r[2]) for r in ranged.groupBy("_range").agg(F.count("*"), F.sum("size")).collect()}
    counts = [held.get(i, (0, 0))[0] for i in range(len(splits) - 1)]
    sizes = [held.get(i, (0, 0))[1] for i in range(len(splits) - 1)]
    rows_before, bytes_before = [0, *accumulate(counts)], [0, *accumulate(sizes)]
    total = max(bytes_before[-1], 1)

    before = docs.sparkSession.createDataFrame(
        [(i, rows_before[i], bytes_before[i]) for i in range(len(sizes))], "_range int, _rows long, _bytes long")
    in_order = Window.partitionBy("_range").orderBy("_position", tie)
    middle = F.col("_bytes") + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    # Neighbouring ranges go to the same task. This is the only time that texts are shuffled:
    # the window below and the files of a shard both follow the order of the ranges.
    walked = (
        ranged.repartitionByRange("_range").join(F.broadcast(before), "_range").withColumns({
            "_row": F.col("_rows") + F.row_number().over(in_order) - 1,
            "shard": F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int")})
    )

    # The first row of each shard, found in the ranges that a border cuts.
    borders = [s * total / shards for s in range(1, shards)]
    cut = {min(bisect_right(bytes_before, b) - 1, len(sizes) - 1) for b in borders}
    near = sorted({r for c in cut for r in (c - 1, c, c + 1)})
    firsts = walked.where(F.col("_range").isin(near)).groupBy("shard").agg(F.min("_row").alias("_first"))
    firsts = docs.sparkSession.createDataFrame(
        [(0, 0)] + [tuple(r) for r in firsts.collect() if r[0]], "shard int, _first long")
    return (walked.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("_row") - F.col("_first"))
            .drop("_position", "_range", "_rows", "_bytes", "_row", "_first"))


def write_shards(docs: DataFrame, target: str, shards: int, records_per_file: int = 100_000,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write every shard to its own folder ``shard=N`` and return the table read back."""
    assign_shards(docs, shards, doc_id, text).sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", records_per_file).partitionBy("shard").parquet(target)
    return docs.sparkSession.read.parquet(target)
