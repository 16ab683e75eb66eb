"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters of other scripts that look like Latin ones, and
digits or signs used in place of letters, become those letters. An Aho-Corasick
automaton finds all terms in one pass. Terms are word beginnings, which covers
inflected forms; hits inside an exception phrase do not count. The summed weights,
plain and per thousand words, give the score through a logistic curve.

``learn_lexicon`` finds terms, weights and curve from a bounded sample of labelled
documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Look-alikes of Latin letters in Cyrillic and Greek, and digits and signs written for letters.
# The digit 1 stands for both i and l, so these two are one letter here.
LOOK_ALIKES = str.maketrans(
    "аеорсухіјѕһԁԛԝвкмнтαοενιρτυχκμ" + "0134578@$l",
    "aeopcyxijshdqwbkmhtaoeviptuxkm" + "oieastbasi")

# Harmless phrases around words that are often meant as insults.
EXCEPTIONS = ("trash can", "clown fish", "pathetic fallacy", "dumb bell", "idiot proof", "worthless cheque")

TOXIC_FROM = 0.3  # the score from which a text counts as toxic

WORD = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    return text.lower().translate(LOOK_ALIKES)


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with weights, exception phrases, and the curve's coefficients
    (constant, summed weight, weight per thousand words)."""

    weights: dict[str, float]
    curve: tuple[float, float, float]
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(fold(term), (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(phrase), None))
        if len(found):
            found.make_automaton()
        return found

    def score(self, weight: np.ndarray, words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(_inputs(weight, words) @ np.array(self.curve)).clip(-30, 30)))


def _inputs(weight: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(weight)), np.log1p(weight), np.log1p(1000 * weight / np.maximum(words, 1))], 1)


def hit_weight(automaton, text: str) -> float:
    """Summed weights of the terms that begin a word outside all exception phrases."""
    if not len(automaton):
        return 0.0
    folded, spared, hits = fold(text), [], []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if start and folded[start - 1].isalpha():
            continue
        if weight is None:
            if not folded[end + 1:end + 2].isalpha():
                spared.append((start, end))
        else:
            hits.append((start, end, weight))
    if spared:
        hits = [h for h in hits if not any(a <= h[0] and h[1] <= b for a, b in spared)]
    return sum(h[2] for h in hits)


def word_beginnings(text: str, lengths: tuple[int, ...] = (4, 5, 6, 7, 9, 12)) -> set[str]:
    """Beginnings of the text's words, and each whole word of 3 to 16 letters."""
    words = set(WORD.findall(fold(text)))
    return {w[:n] for n in lengths for w in words if len(w) > n} | {w for w in words if 3 <= len(w) <= 16}


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_candidates: int = 20_000,
                  min_support: int = 3, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> Lexicon:
    """Learn from at most ``max_rows`` labelled documents, chosen by the hash of their id.

    Candidates are word beginnings seen in at least ``min_support`` toxic documents
    and far more often there than elsewhere. The lexicon takes, one after the other,
    the candidate that explains most toxic documents not yet explained, so words that
    merely occur along with an insult stay out. The ``max_candidates`` with most toxic
    documents are weighed against each other, so that this step is bounded too. NULL labels, ids and texts are left
    out; of repeated labels the highest counts. Without toxic examples the lexicon is
    empty and every score is low.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(
        F.col(doc_id).alias("id")).agg(F.max(F.col(label).cast("int")).alias("toxic"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    rows = docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(
        F.broadcast(known), "id").select("text", "toxic")
    totals = {r[0]: r[1] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic:
        return Lexicon({}, (-4.0, 0.0, 0.0))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 500):  # counts of a few documents at a time
                part, seen = batch.iloc[low:low + 500], (Counter(), Counter())
                for words, is_toxic in zip(part["text"], part["toxic"], strict=True):
                    seen[is_toxic].update(word_beginnings(words))
                terms = list(seen[0].keys() | seen[1].keys())
                yield pd.DataFrame({"term": terms, "toxic": [seen[1][t] for t in terms],
                                    "clean": [seen[0][t] for t in terms]})

    n_toxic, n_clean = F.sum("toxic"), F.sum("clean")
    odds = F.ln((n_toxic + 0.5) / (toxic + 1)) - F.ln((n_clean + 0.5) / (clean + 1))
    found = (
        rows.mapInPandas(count, "term string, toxic bigint, clean bigint").groupBy("term")
        .agg(n_toxic.alias("toxic"), n_clean.alias("clean"), odds.alias("odds"))
        .where((F.col("toxic") >= min_support) & (F.col("odds") > 2.5))
        .orderBy(F.desc(F.col("toxic") - 3 * F.col("clean")), F.desc(F.length("term")), "term").limit(max_candidates).collect()
    )
    weights = {r.term: r.odds for r in found}
    order = {r.term: k for k, r in enumerate(found)}

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = [sorted(order[t] for t in word_beginnings(w) if t in order) for w in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "terms": terms})

    held = [r.terms for r in rows.where("toxic = 1").mapInPandas(members, "toxic int, terms array<int>").collect()]
    chosen = _explaining(held, [r.clean for r in found], min_support=2)
    kept = {found[k].term: round(weights[found[k].term], 4) for k in chosen}

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = Lexicon(kept, (0, 0, 0)).automaton()
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "weight": [hit_weight(automaton, t) for t in batch["text"]],
                                "words": [t.count(" ") + 1 for t in batch["text"]]})

    measured = rows.mapInPandas(measure, "toxic int, weight double, words bigint").toPandas()
    return Lexicon(kept, _fit(_inputs(measured["weight"].to_numpy(), measured["words"].to_numpy()),
                              measured["toxic"].to_numpy()))


def _explaining(held: list[list[int]], clean: list[int], min_support: int) -> list[int]:
    """Candidates by how many more documents each explains, less its clean ones."""
    documents: dict[int, set[int]] = {}
    for doc, terms in enumerate(held):
        for term in terms:
            documents.setdefault(term, set()).add(doc)
    chosen, open_ = [], dict(documents)
    while open_:
        best = max(open_, key=lambda t: (len(open_[t]) - 3 * clean[t], -t))
        gained = open_.pop(best)
        if len(gained) - 3 * clean[best] < min_support:
            break
        chosen.append(best)
        open_ = {t: rest for t, docs in open_.items() if len(rest := docs - gained) >= min_support}
    return chosen


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> tuple[float, float, float]:
    """Logistic regression by Newton's method with a small ridge penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)),
                               x.T @ (p - y) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def toxicity_of(text: Column, lexicon: Lexicon) -> Column:
    """The score of a text, from 0 to 1; a NULL text counts as empty. Only the text itself goes through Python."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            weight = np.array([hit_weight(automaton, t) for t in texts], float)
            words = np.array([t.count(" ") + 1 for t in texts], float)
            yield pd.Series(lexicon.score(weight, words) if len(texts) else [], dtype=float)

    return F.pandas_udf(score, "double")(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns plus ``score``; repeated rows stay, and an empty table gives an empty result."""
    return docs.select(*keep, toxicity_of(F.col(text), lexicon).alias("score"))
