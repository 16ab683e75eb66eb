"""Document quality by co-training two classifiers.

One classifier sees the text itself, as frequencies of its words, its characters and
three-character patterns; the other sees what is known about the page: source, language, length and layout.
Both start from the same labelled documents. In each round, either one scores all other
documents and labels those it is surest about for the other. Their outputs are then
calibrated on labelled documents that neither was fitted on, and combined into one
score for every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subrev.session import work_dir

# Kinds of bytes that patterns are made of: other signs, space, line break, vowel,
# consonant, capital, digit, sentence mark, other punctuation, non-ASCII.
KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b" \t", b"\r\n", b"aeiou", b"bcdfghjklmnpqrstvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                b"0123456789", b".,", b";:!?'\"()-|", bytes(range(128, 256))), start=1):
    KINDS[list(_bytes)] = _kind
NAME_SLOTS = 64
GRAM_SLOTS = 1024  # for words and pairs of words, and as many for characters in a row
SURE = np.log(9)  # a label is handed over only where it is right nine times in ten, by held-back labels
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _grams(items: np.ndarray, longest: int) -> np.ndarray:
    """Square roots of the frequencies of one to ``longest`` items in a row, in hashed slots."""
    found, joined = np.zeros(GRAM_SLOTS), np.zeros(len(items), np.uint64)
    for n in range(min(longest, len(items))):
        joined = (joined[:len(items) - n] + items[n:] + np.uint64(1)) * _MIX
        joined ^= joined >> np.uint64(32)
        found += np.bincount((joined % np.uint64(GRAM_SLOTS)).astype(np.int64), minlength=GRAM_SLOTS)
    return np.sqrt(found / max(found.sum(), 1)).astype(np.float32)


def text_view(text: str) -> np.ndarray:
    """Byte patterns, then words and characters of any script, all of the whole text."""
    lower = text.lower()
    words = np.array([zlib.crc32(w.encode()) for w in lower.split()], np.uint64)
    characters = np.frombuffer(lower.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return np.concatenate([_patterns(text), _grams(words, 2), _grams(characters, 3)])


def _patterns(text: str) -> np.ndarray:
    """Square roots of the frequencies of three kinds of bytes in a row."""
    kinds = KINDS[np.frombuffer(text.encode(), np.uint8)]
    if len(kinds) < 3:
        return np.zeros(1000, np.float32)
    found = np.bincount(kinds[:-2] * 100 + kinds[1:-1] * 10 + kinds[2:], minlength=1000)
    return np.sqrt(found / (len(kinds) - 2)).astype(np.float32)


def page_view(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """Source and language in hashed slots, length and line layout."""
    out = np.zeros(2 * NAME_SLOTS + 4, np.float32)
    for k, name in enumerate((source, lang)):
        out[k * NAME_SLOTS + zlib.crc32((name or "").encode()) % NAME_SLOTS] = 1
    lines = text.count("\n") + 1
    out[-4:] = np.log1p(len(text)) / 10, np.log1p(lines) / 10, np.log1p(len(text) / lines) / 10, text.count(" ") / (len(text) + 1)
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Weights, the constant last, with both classes counting the same."""
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    w = ahead = np.zeros(x.shape[1] + 1)
    rate = 4 / max(float((weight * (np.einsum("ij,ij->i", x, x) + 1)).sum()), 1e-9)
    for step in range(steps):  # accelerated gradient descent
        off = weight * (1 / (1 + np.exp(-logit(x, ahead.astype(x.dtype)).clip(-30, 30))) - y)
        new = ahead - rate * (np.r_[x.T @ off.astype(x.dtype), off.sum()] + penalty * ahead)
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


def logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


@dataclass(frozen=True)
class QualityModel:
    text: np.ndarray
    page: np.ndarray
    combined: np.ndarray  # for the two classifiers' outputs


def learn_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 10_000, max_exchanged: int = 2_000,
                  rounds: int = 2, share: float = 0.05) -> QualityModel:
    """Co-train on the labelled documents and on what the classifiers are surest about among all others.

    In each round both classifiers score every document without a label. The ``share``
    of them that a classifier is surest about, in the labels' proportion, gets labels for
    the other one, unless labels held back for calibration show that it errs too often. Fitting is what is bounded: it takes about ``max_labelled`` labelled
    documents and ``max_exchanged`` more per classifier and round, drawn by a hash of their id.

    NULL labels and ids are left out; of repeated labels the highest counts. Without any
    labelled document the model scores every text 0.5.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", "source", "lang").where("doc_id is not null")
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max("quality").cast("int").alias("label"))
    _, label, texts, pages = _views(docs, _drawn(known, max_labelled, 0))
    if not len(label):
        return QualityModel(np.zeros(texts.shape[1] + 1), np.zeros(pages.shape[1] + 1), np.zeros(3))
    calibrating = np.arange(len(label)) % 4 == 0
    held = texts[calibrating], pages[calibrating], label[calibrating]
    good = float((label == 1).mean())
    views, given = [texts[~calibrating], pages[~calibrating]], [label[~calibrating]] * 2
    del texts, pages

    for step in range(rounds + 1):
        models = [fit_logistic(view, own) for view, own in zip(views, given, strict=True)]
        if step == rounds:
            break
        target = f"{work_dir(spark, 'co-training')}/scores"
        _score(docs, *models).join(known.select("doc_id"), "doc_id", "left_anti").write.parquet(target)
        scores = spark.read.parquet(target)
        ends = scores.agg(*(F.percentile_approx(name, [share * (1 - good), 1 - share * good], 10_000) for name in ("text", "page"))).first()
        for k, name in enumerate(("text", "page")):
            slope, constant = fit_logistic(logit(held[k], models[k])[:, None], held[2], penalty=1e-3)
            if ends[k] is None or slope <= 0:  # nothing to label, or a view that says nothing about quality
                continue
            low, high = min(ends[k][0], (-SURE - constant) / slope), max(ends[k][1], (SURE - constant) / slope)
            sure = F.when(F.col(name) <= low, 0).when(F.col(name) >= high, 1)
            chosen = scores.select("doc_id", sure.alias("label")).where("label is not null").dropDuplicates(["doc_id"])
            _, label, *new = _views(docs, _drawn(chosen, max_exchanged, step + 1))
            other = 1 - k
            views[other] = np.concatenate([views[other], new[other]])
            given[other] = np.concatenate([given[other], label])
    both = np.stack([logit(view, model) for view, model in zip(held, models, strict=False)], 1)
    return QualityModel(*models, fit_logistic(both, held[2], penalty=1e-3))


def _drawn(rows: DataFrame, count: int, draw: int) -> DataFrame:
    """About ``count`` rows, those with the smallest hashes of ``doc_id``; all if there are fewer."""
    fraction = min(count / max(rows.count(), 1), 1.0)
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(draw)), F.lit(1 << 20)) < int(fraction * (1 << 20)))


def _batch_views(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = list(zip(batch["text"].fillna(""), batch["source"], batch["lang"], strict=True))
    return np.stack([text_view(t) for t, _, _ in rows]), np.stack([page_view(*r) for r in rows])


def _views(docs: DataFrame, chosen: DataFrame) -> tuple[np.ndarray, ...]:
    """Ids, labels and both views of a bounded choice of documents, in the order of their ids."""
    def view(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[k:k + 500] for b in batches for k in range(0, len(b), 500)):
            texts, pages = _batch_views(batch)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "t": [t.astype(np.float16).tobytes() for t in texts], "p": [p.tobytes() for p in pages]})

    found = docs.join(F.broadcast(chosen), "doc_id").mapInPandas(view, "doc_id bigint, label int, t binary, p binary").toArrow()
    order = np.lexsort((found["label"].to_numpy(), found["doc_id"].to_numpy()))
    empty = text_view("").size, page_view("", None, None).size
    texts, pages = (np.frombuffer(b"".join(found[name].to_pylist()), kind).reshape(-1, width)[order].astype(np.float32)
                    for name, kind, width in (("t", np.float16, empty[0]), ("p", np.float32, empty[1])))
    return found["doc_id"].to_numpy()[order], found["label"].to_numpy()[order], texts, pages


def _score(docs: DataFrame, text: np.ndarray, page: np.ndarray) -> DataFrame:
    """``doc_id`` and the outputs of both classifiers for every row; NULL texts count as empty."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[k:k + 500] for b in batches for k in range(0, len(b), 500)):
            texts, pages = _batch_views(batch)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": logit(texts, text), "page": logit(pages, page)})

    return docs.select("doc_id", "text", "source", "lang").mapInPandas(score, "doc_id bigint, text double, page double")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every row; NULL texts count as empty."""
    text, page, constant = (F.lit(float(w)) for w in model.combined)
    return _score(docs, model.text, model.page).select(
        "doc_id", (1 / (1 + F.exp(-(F.col("text") * text + F.col("page") * page + constant)))).alias("score"))
