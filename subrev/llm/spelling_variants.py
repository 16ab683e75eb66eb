"""Spelling variants: words that differ from a far more frequent word by one character.

Two words are near if one inserted, deleted or replaced code point makes them equal.
Then what they share at the beginning and at the end covers all but one character of
the longer word, and one of the two shares covers half of it. So words are grouped by
half of their letters, once from the front and once from the back, and only groups are
compared: as matrices of code points, filled up with zeros, block against block.

Groups of more than ``BLOCK`` words are dealt out as pairs of blocks, so no task holds
more than two. Tasks return one row per word and block, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subrev.session import work_dir

LETTERS = "A-Za-zÀ-ÿ"
BLOCK = 4096  # words of a group that are compared in one task with as many others
TILE = 512  # words of a block that are compared at once
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters; A to Z become small letters. NULL texts have no words."""
    runs = F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(f"[{LETTERS}]+"), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word"))


def _matrix(words: list[str], width: int) -> np.ndarray:
    """Code points of each word, with zeros behind it."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(-1, width)


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many columns from the first agree, for each row of ``a`` with each of ``b``."""
    same, count = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.int32)
    for k in range(a.shape[1]):
        same &= a[:, k, None] == b[None, :, k]
        if not same.any():
            break
        count += same
    return count


class _Tile:
    """Words of a block as matrices from the front and from the back."""

    def __init__(self, words: list[str], longer: int):
        self.words = np.array(words, object)
        self.full = np.array([len(w) == longer for w in words])
        self.front, self.back = _matrix(words, longer), _matrix([w[::-1] for w in words], longer)

    def near(self, other: _Tile, longer: int, from_back: bool) -> np.ndarray:
        front = _shared(self.front, other.front)
        found = (front + _shared(self.back, other.back) >= longer - 1) & (front < longer)  # a word isn't near itself
        # Pairs of two shorter words belong to another group; pairs that share both halves to the one from the front.
        return found & (self.full[:, None] | other.full) & ((front < longer // 2) == from_back)


def near_words(words: list[str], n: np.ndarray, blocks: np.ndarray, longer: int, from_back: bool):
    """(word, number of near words, n and spelling of the first of them) per word and tile.

    Words come by falling ``n``, equal ones in code-point order. ``blocks`` is 0 or 1; if
    both occur, only words of different blocks are compared.
    """
    sides = [np.flatnonzero(blocks == b) for b in (0, 1)]
    cut = [[(_Tile([words[i] for i in side[k:k + TILE]], longer), n[side[k:k + TILE]]) for k in range(0, len(side), TILE)]
           for side in sides]
    whole = not cut[0] or not cut[1]
    rows, columns = (cut[0] or cut[1],) * 2 if whole else cut
    for i, (a, n_a) in enumerate(rows):
        for b, n_b in columns[i:] if whole else columns:
            near = a.near(b, longer, from_back)
            for one, other, n_other, found in ((a, b, n_b, near), (b, a, n_a, near.T))[:1 if a is b else 2]:
                at = np.flatnonzero(found.any(axis=1))
                first = found[at].argmax(axis=1)
                yield from zip(one.words[at], found[at].sum(axis=1).tolist(), n_other[first].tolist(), other.words[first], strict=True)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows with equal keys together; they follow each other, but may go on in the next batch."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]).combine_chunks() if held else rows
        keys = [rows.column(k).to_numpy() for k in range(5)]
        new = np.flatnonzero(np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)]) if len(rows) else []
        for a, b in zip(new[:-1], new[1:], strict=True):
            if b - a > 1:
                yield rows.slice(a, b - a)
        held = rows.slice(new[-1]) if len(new) else None
    if held:
        yield held


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = []

    def packed() -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)], ["word", "near", "n", "best"])

    for group in _groups(batches):
        longer, from_back = group.column(0)[0].as_py(), group.column(1)[0].as_py()
        out += near_words(group.column("word").to_pylist(), group.column("n").to_numpy(), group.column("side").to_numpy(),
                          longer, from_back)
        if len(out) > 20_000:
            yield packed()
            out.clear()
    yield packed()


def _near(known: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best``: the most frequent near word, as (-n, word)."""
    def half(longer: Column, from_back: bool) -> Column:
        part = F.right("word", F.floor(longer / 2)) if from_back else F.left("word", F.floor(longer / 2))
        return F.struct(longer.alias("longer"), F.lit(from_back).alias("from_back"), F.xxhash64(part).alias("half"))

    size = F.length("word")
    key = ["longer", "from_back", "half"]
    keyed = known.select("word", "n", F.explode(F.array(*(half(x, b) for x in (size, size + 1) for b in (False, True)))).alias("k")
                         ).select("word", "n", "k.*")
    blocks = keyed.groupBy(key).agg(F.count("*").alias("words")).where("words > 1").select(
        *key, F.ceil(F.col("words") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(
        F.least(F.col("own"), o).alias("i"), F.greatest(F.col("own"), o).alias("j"), (F.col("own") > o).cast("int").alias("side")))
    dealt = keyed.join(blocks, key).withColumn("own", own).select(*key, F.explode(meets).alias("m"), "word", "n").select(
        *key, "m.i", "m.j", "m.side", "word", "n")
    compared = dealt.repartition(*key, "i", "j").sortWithinPartitions(*key, "i", "j", F.desc("n"), "word").mapInArrow(
        _compare, "word string, near bigint, n bigint, best string")
    return compared.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "best")).alias("best"))


def spelling_variants(words: DataFrame, min_chars: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Group the spellings in column ``word``, one row per occurrence.

    Words of at least ``min_chars`` code points and ``min_count`` occurrences take part.
    Returns ``word``, ``n`` (occurrences), ``n_near`` (near words), ``form`` (the most
    frequent near word, the first in code-point order if several are, if it occurs at
    least ``times`` as often; else NULL), ``form_n`` and ``root``, where the forms of forms
    lead to, which names the group. NULL words are left out; an empty table gives an
    empty result.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could lead in a circle")
    spark = words.sparkSession
    folder = work_dir(spark, "spelling-variants")
    words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= min_count).write.parquet(f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known")
    found = F.when(-F.col("best.n") >= times * F.col("n"), F.struct(F.col("best.best").alias("form"), (-F.col("best.n")).alias("form_n")))
    known.join(_near(known), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), found.alias("f")).select(
        "word", "n", "n_near", "f.*").write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")

    # Each form is several times as frequent, so chains are short; every pass doubles how far a word has come.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    longest = math.log(max(known.agg(F.max("n")).first()[0] or 1, 2), times)
    for step in range(max(math.ceil(math.log2(max(longest, 1))), 0)):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(f"{folder}/roots-{step}")
        roots = spark.read.parquet(f"{folder}/roots-{step}")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
