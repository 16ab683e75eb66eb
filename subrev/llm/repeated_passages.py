"""Repeated passages: every stretch of words that already stood earlier in the corpus is removed.

A window is ``WINDOW`` words in a row. The first document, by id, that holds a
window keeps it; wherever the same words start again later, they go. Overlapping
windows join up, so what is removed are the longest repeats, from ``WINDOW`` words on.

1. Seeds. The smallest hash of ``SEED_WORDS`` words within a window is its seed.
   It depends on the window's words alone, so equal windows have equal seeds, and
   neighbouring windows mostly share one: there is a seed for about every eighth word.
2. Extension. A seed carries the hashes of its windows, which reach as far as
   possible to both sides. Seeds are sorted by hash, place after place, so equal
   windows meet in one batch, whatever their number. Only the seeds at both ends of
   a batch may go on in the next one; their windows are compared in a second step.
3. Removal. Repeats return to their texts, where they are merged and cut out.

Ranges split a seed that very many documents hold, so no task grows with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from subrev.session import work_dir

WINDOW = 20
SEED_WORDS = 5
REMEMBERED = 400_000  # word hashes per worker; a full table starts again
SEEDS_AT_ONCE = 20_000

_BASE = 0x9E3779B97F4A7C15
_SEEDS = "seed bigint, id bigint, version bigint, start int, windows array<bigint>"
_REPEATS = "id bigint, version bigint, first int, end int, window bigint"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class WordHashes(dict):
    """64-bit hashes of words, remembered because most words return."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, as far as texts have needed them."""

    def __init__(self):
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(2 * n, base, np.uint64)])
                                  for base in (_BASE, pow(_BASE, -1, 2**64)))
        return self.up[:n], self.down[:n]


_hashes, _powers = WordHashes(), _Powers()


def _hashes_in_a_row(words: np.ndarray, count: int) -> np.ndarray:
    """A hash for each ``count`` words in a row."""
    up, down = _powers.upto(len(words))
    sums = np.r_[np.uint64(0), np.cumsum(words * up)]
    return _mix((sums[count:] - sums[:-count]) * down[:len(words) - count + 1])


def find_seeds(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed hashes, the first window that each seed serves, and the hashes of all windows."""
    listed = text.split()  # bytes are split at the space and the control characters 9 to 13
    if len(listed) < WINDOW:
        return (np.zeros(0, np.uint64),) * 3
    words = np.fromiter(map(_hashes.__getitem__, listed), np.uint64, len(listed))
    seeds, windows = _hashes_in_a_row(words, SEED_WORDS), _hashes_in_a_row(words, WINDOW)
    within = np.lib.stride_tricks.sliding_window_view(seeds, WINDOW - SEED_WORDS + 1)
    at = within.argmin(axis=1) + np.arange(len(windows))
    first = np.flatnonzero(np.r_[True, np.diff(at) != 0])
    return seeds[at[first]], first, windows


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(k, 1000) for b in batches for k in range(0, b.num_rows, 1000)):
        found = [find_seeds(t.as_py() or b"") for t in batch.column(2)]
        row = np.repeat(np.arange(len(found)), [len(s) for s, _, _ in found])
        lengths = np.concatenate([np.diff(np.r_[first, len(w)]) if len(w) else first for _, first, w in found]).astype(np.int64)
        windows = np.concatenate([w for _, _, w in found]).view(np.int64)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([s for s, _, _ in found]).view(np.int64)),
            *(batch.column(k).take(pa.array(row)) for k in (0, 1)),
            pa.array(np.concatenate([first for _, first, _ in found]).astype(np.int32)),
            pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32)), pa.array(windows)),
        ], ["seed", "id", "version", "start", "windows"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among seeds that are sorted by hash and place.

    Rows with a ``window`` come from the seeds at both ends of a batch: the first
    place there, which may be a repeat of one in another batch.
    """
    for batch in (b.slice(k, SEEDS_AT_ONCE) for b in batches for k in range(0, b.num_rows, SEEDS_AT_ONCE)):
        seed, doc, version, start = (batch.column(k).to_numpy() for k in range(4))
        counts = batch.column(4).value_lengths().to_numpy()
        window = batch.column(4).flatten().to_numpy()
        row = np.repeat(np.arange(len(seed)), counts)
        place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)

        order = np.argsort(window, kind="stable")  # the earliest place of equal windows stays in front
        new = np.r_[True, np.diff(window[order]) != 0]
        first = np.empty(len(row), np.int64)
        first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        # A row given twice has the same place again, which is not an earlier one.
        again = (place != place[first]) | (doc[row] != doc[row[first]]) | (version[row] != version[row[first]])

        follows = np.r_[False, again[1:] & again[:-1] & (np.diff(row) == 0)]
        begins, ends = np.flatnonzero(again & ~follows), np.flatnonzero(again & ~np.r_[follows[1:], False])
        edge = (seed == seed[0]) | (seed == seed[-1])
        open_ = np.flatnonzero(edge[row] & (first == np.arange(len(row))))
        at = np.r_[begins, open_]
        yield pa.RecordBatch.from_arrays([
            pa.array(doc[row[at]]), pa.array(version[row[at]]), pa.array(place[at].astype(np.int32)),
            pa.array((place[np.r_[ends, open_]] + WINDOW).astype(np.int32)),
            pa.array(window[at], mask=np.arange(len(at)) < len(begins)),
        ], ["id", "version", "first", "end", "window"])


def find_repeats(texts: DataFrame) -> DataFrame:
    """``id``, ``version``, ``first`` and ``end``: stretches of words that stand earlier too, still in pieces.

    ``texts`` has ``id``, ``version`` and ``body`` (binary). A place is earlier if its
    id is smaller, then its version, then its position.
    """
    spark = texts.sparkSession
    target = f"{work_dir(spark, 'repeated-passages')}/found"
    texts.select("id", "version", "body").mapInArrow(_seed_rows, _SEEDS).repartitionByRange(
        "seed", "id", "version", "start").sortWithinPartitions("seed", "id", "version", "start").mapInArrow(
        _compare, _REPEATS).write.parquet(target)
    found = spark.read.parquet(target)
    place = F.struct("id", "version", "first")
    open_ = found.where("window is not null")
    earliest = open_.groupBy("window").agg(F.min(place).alias("earliest"))
    across = open_.join(earliest, "window").where(place != F.col("earliest"))
    return found.where("window is null").drop("window").unionByName(across.select("id", "version", "first", "end"))


_SPAN = StructType().add("first", "integer").add("end", "integer")


@F.arrow_udf(StructType().add("words", LongType()).add("removed", LongType()).add("kept", "string").add("passages", ArrayType(_SPAN)))
def _without(text: pa.Array, repeats: pa.Array) -> pa.Array:
    rows = []
    for body, spans in zip(text, repeats.to_pylist(), strict=True):
        words, kept, merged = body.as_py().split(), [], []
        for span in spans or ():  # in order of their beginning
            if merged and span["first"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        at = 0
        for span in merged:
            kept += words[at:span["first"]]
            at = span["end"]
        kept += words[at:]
        rows.append({"words": len(words), "removed": len(words) - len(kept), "kept": b" ".join(kept).decode(), "passages": merged})
    return pa.array(rows, pa.struct([("words", pa.int64()), ("removed", pa.int64()), ("kept", pa.string()), (
        "passages", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))]))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``words``, ``removed`` (both counts), ``kept`` (the text left, with single spaces) and
    ``passages``: the removed stretches as word positions from 0, the end exclusive.

    Every row returns. NULL and empty texts have no words. A NULL id comes before all
    others. Rows that share an id are ordered by a checksum of their texts; if these are
    equal too, the rows count as one document and lose nothing to each other. Other
    columns are left out, and an empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)).alias("id"),
                        F.crc32(body).alias("version"), body.alias("body"))
    repeats = find_repeats(texts).groupBy("id", "version").agg(
        F.sort_array(F.collect_list(F.struct("first", "end"))).alias("repeats"))
    return texts.join(repeats.hint("merge"), ["id", "version"], "left").select(
        "doc_id", _without("body", "repeats").alias("x")).select("doc_id", "x.*")
