"""Near duplicates: an exact Jaccard join of word-shingle sets.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of at least ``SIMILARITY``. The result names, for every document, the
group of texts it is connected to through links.

1. Equal sets are one class from the start, so copies cost nothing further.
2. Shingles are ordered by hash. Linked sets must share many of their first
   shingles; a class whose first shingles are nearly all its own has no partner
   and leaves. The others are partitioned by the shingles they share.
3. Each partition is a matrix of shingles against groups of a few dozen similar
   sets. A group is stored as the union of its shingles, which bounds the overlap
   of a set with each member. Only groups that could hold a partner are opened,
   and only for sets that are not connected to them yet.

Large partitions are cut into blocks and compared block against block, so no
task holds more than two blocks. Nothing is estimated: every link between
different texts is either found or joins two texts that are already connected.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subrev.llm.components import connected_components
from subrev.llm.shingles import shingle_sets
from subrev.session import work_dir

SIMILARITY = 80  # percent
MARGIN = 10  # linked sets share at least size / MARGIN of their first shingles
SETS_PER_GROUP = 32
SETS_PER_BLOCK = 2048
SHINGLES_PER_BLOCK = 400_000
ROWS_AT_ONCE = 1000
CLASSES_KEPT = 200_000  # classes that a task remembers, so as to list the first shingles of copies once
UNUSED_BITS = np.uint64(24)  # 40 bits find the sets to compare; an accidental match only adds a comparison


def _least_overlap(n):
    """Shingles that a partner must share with a set of ``n``."""
    return -(-SIMILARITY * n // 100)


def _margin(n):
    """How many of the first shingles linked sets share at least, for the smaller of both."""
    return np.maximum(n // MARGIN, 1)


def first_shingles(shingles: np.ndarray) -> np.ndarray:
    """The shingles that are compared: so many that linked sets share ``_margin`` of them."""
    n = len(shingles)
    return shingles[:n - _least_overlap(n) + int(_margin(n))] if n else shingles


def class_of(shingles: np.ndarray) -> int:
    """A number that stands for the whole set."""
    turned = shingles * np.uint64(0x9E3779B97F4A7C15)
    return int((turned ^ (turned >> np.uint64(31))).sum().view(np.int64))


def _shingled(docs: DataFrame) -> DataFrame:
    """Set size, a hash that stands for the set, and the first shingles of each text.

    Where a task meets the same set again, it leaves the first shingles out."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = set()
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, b.num_rows, ROWS_AT_ONCE)):
            sizes, classes, firsts = [], [], []
            for own in shingle_sets([t or b"" for t in batch.column(1).to_pylist()]):
                sizes.append(len(own))
                classes.append(class_of(own) if len(own) else None)
                again = classes[-1] is None or classes[-1] in listed
                firsts.append(None if again else (first_shingles(own) >> UNUSED_BITS).view(np.int64))
                listed.add(classes[-1])
            if len(listed) > CLASSES_KEPT:
                listed.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                 pa.array(firsts, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "class", "firsts"])

    return docs.mapInArrow(shingle, "doc_id bigint, n_shingles bigint, class bigint, firsts array<bigint>")


def _compressed(bodies: DataFrame) -> DataFrame:
    """The texts are shuffled twice, so each is packed first."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, b.num_rows, ROWS_AT_ONCE)):
            packed = [zlib.compress(t or b"", 1) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "body"])

    return bodies.mapInArrow(pack, "doc_id bigint, body binary")


class _Groups:
    """Sets that are connected so far, by union-find."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i


def link_sets(sets: list[np.ndarray], side: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what is similar. ``side``: with two blocks, 0 or 1; only
    links between sides are looked for then."""
    order = sorted(range(len(sets)), key=lambda i: (side[i], tuple(sets[i][:3].tolist())))
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    flat, starts = np.concatenate(sets), np.r_[0, np.cumsum(sizes)]
    least, joined, links = _least_overlap(sizes), _Groups(len(sets)), []
    second = int(np.count_nonzero(side == 0))  # the first set of the other block, if there is one
    for low in range(0, second, SETS_PER_GROUP):
        high = min(low + SETS_PER_GROUP, second)
        own = flat[starts[low]:starts[high]]
        owner = np.repeat(np.arange(high - low), sizes[low:high])
        by_value = np.argsort(own, kind="stable")
        union, first = np.unique(own[by_value], return_index=True)
        holders = np.diff(np.r_[first, len(own)])
        # The other block asks, or else all sets up to the end of this group.
        asking = range(second, len(sets)) if second < len(sets) else range(high)
        begin = starts[asking.start]
        asked = flat[begin:starts[asking.stop]]
        where = np.searchsorted(union, asked).clip(max=len(union) - 1)
        inside = union[where] == asked
        overlap = np.add.reduceat(inside.astype(np.int64), starts[asking.start:asking.stop] - begin)
        for q in (asking.start + np.flatnonzero(overlap >= least[asking.start:asking.stop])).tolist():
            root = joined.root(q)
            if all(joined.root(m) == root for m in range(low, high)):
                continue
            held = slice(starts[q] - begin, starts[q + 1] - begin)
            hit = where[held][inside[held]]
            spans = holders[hit]
            at = np.repeat(first[hit] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
            shared = np.bincount(owner[by_value[at]], minlength=high - low)
            similar = 100 * shared >= SIMILARITY * (sizes[q] + sizes[low:high] - shared)
            for m in (low + np.flatnonzero(similar)).tolist():
                a, b = joined.root(m), joined.root(q)
                if a != b:
                    joined.parent[max(a, b)] = min(a, b)
                    links.append((order[m], order[q]))
    return links


def _link_block(block: pd.DataFrame) -> pd.DataFrame:
    """Links within a block, or between the two blocks of a pair."""
    sets = list(shingle_sets([zlib.decompress(t) for t in block["body"]]))
    # An id may be repeated with another text, which then is not the one of this class.
    right = [len(s) > 0 and class_of(s) == c for s, c in zip(sets, block["class"], strict=True)]
    keep = np.flatnonzero(np.array(right, bool) & ~block["class"].where(right).duplicated().to_numpy())
    sets, classes = [sets[i] for i in keep], block["class"].to_numpy()[keep]
    side = block["side"].to_numpy()[keep]
    links = link_sets(sets, side) if len(sets) > 1 else []
    return pd.DataFrame([(classes[a], classes[b]) for a, b in links], columns=["a", "b"]).astype("int64")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id connected to it.

    Texts that are NULL or hold no words have no shingles and are linked with
    nothing. Repeated rows stay; rows that repeat an id with other texts connect
    what those texts are linked to only through the texts. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    bodies = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("body"))
    _shingled(bodies).write.option("compression", "zstd").parquet(f"{folder}/shingled")
    shingled = spark.read.parquet(f"{folder}/shingled")

    # One document stands for each class of equal sets; ids may repeat, so the class stays the key.
    classes = shingled.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.count("firsts").alias("listed"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    # Both uses of the listed shingles have the same columns, so that they are shuffled once.
    posted = shingled.select("class", F.explode("firsts").alias("shingle")).repartition("shingle")
    shared = posted.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    posted.join(shared.select("shingle").hint("shuffle_hash"), "shingle").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    # A partner has at least SIMILARITY percent of the size, and shares its own margin.
    needed = F.greatest(F.floor(F.floor(F.col("n") * SIMILARITY / 100) / MARGIN), F.lit(1))
    candidates = shared.groupBy("class").agg(F.count("*").alias("held")).join(classes, "class").where(
        F.col("held") >= needed * F.col("listed")).select("class")
    kept = shared.join(candidates, "class").select("class", "shingle").repartition("shingle")
    least = kept.groupBy("shingle").agg(F.min("class").alias("least"))
    partitions = connected_components(kept.join(least, "shingle").select(
        F.col("class").alias("a"), F.col("least").alias("b")).distinct())

    # Partitions of more than one block are cut by size, since linked sets differ by a
    # quarter at most: a band of sizes meets itself and the next one, block against block.
    sized = partitions.withColumnRenamed("node", "class").join(classes, "class")
    fill = F.greatest(F.count("*") / SETS_PER_BLOCK, F.sum("n") / SHINGLES_PER_BLOCK)
    large = sized.groupBy("component").agg((fill > 1).alias("large"))
    banded = sized.join(large, "component").withColumn(
        "band", F.when(F.col("large"), F.floor(F.ln("n") / math.log(1.26))).otherwise(0).cast("int"))
    in_order = Window.partitionBy("component").orderBy("band")
    blocks = banded.groupBy("component", "band").agg(F.ceil(fill).cast("int").alias("blocks"))
    blocks = blocks.select(
        "*", F.when(F.lag("band").over(in_order) == F.col("band") - 1, F.lag("blocks").over(in_order)).alias("lower"),
        F.when(F.lead("band").over(in_order) == F.col("band") + 1, F.lead("blocks").over(in_order)).alias("upper"))
    placed = banded.join(blocks, ["component", "band"]).withColumn(
        "block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))

    def pairs(count: str, pair) -> Column:
        numbers = F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1))
        return F.coalesce(F.transform(numbers, pair), F.array().cast(
            "array<struct<band: int, i: int, step: int, j: int, side: int>>"))

    def pair(band, i, step, j, side):
        return F.struct(band.alias("band"), i.alias("i"), F.lit(step).alias("step"), j.alias("j"), side.alias("side"))

    band, block = F.col("band"), F.col("block")
    meets = F.concat(
        pairs("blocks", lambda o: pair(band, F.least(o, block), 0, F.greatest(o, block), (o < block).cast("int"))),
        pairs("upper", lambda o: pair(band, block, 1, o, F.lit(0))),
        pairs("lower", lambda o: pair(band - 1, o, 1, block, F.lit(1))))
    compared = _compressed(bodies).join(placed.select("doc_id", "class", "component", F.explode(meets).alias("meet")), "doc_id").select(
        "class", "body", "component", "meet.*")
    links = compared.groupBy("component", "band", "i", "step", "j").applyInPandas(_link_block, "a bigint, b bigint")
    joined = connected_components(links)
    named = classes.join(joined.withColumnRenamed("node", "class"), "class")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("least_id"))
    groups = classes.join(named.join(smallest, "component").select("class", "least_id"), "class", "left").select(
        "class", F.coalesce("least_id", "doc_id").alias("component_id"))
    return shingled.select("doc_id", "n_shingles", "class").join(groups, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
