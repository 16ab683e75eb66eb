"""Removed repeats against a search through all windows."""

import random

import pytest

from subrev.llm import repeated_passages
from tests.llm.corpus_rows import ODD_TEXTS, odd_documents


def without_repeats(texts):
    """For each text, which of its words stay."""
    seen, result = set(), []
    for text in texts:
        words = (text or "").encode().split()
        stays = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                stays[i:i + 20] = [False] * 20
            seen.add(window)
        result.append((len(words), b" ".join(w for w, s in zip(words, stays, strict=True) if s).decode()))
    return result


def built_texts():
    rng = random.Random(11)
    passages = [[f"w{rng.randrange(300)}" for _ in range(n)] for n in (19, 20, 21, 60, 400)]
    texts = [*ODD_TEXTS, "go " * 45, "to and fro " * 30]
    for _ in range(60):  # shared passages between words of their own, some cut short or in capitals
        words = []
        for _ in range(rng.randrange(1, 5)):
            part = rng.choice(passages)
            words += [f"own{rng.randrange(10**6)}" for _ in range(rng.randrange(30))] + part[rng.randrange(3):]
        texts.append(rng.choice([" ", "\n", "  "]).join(words).replace("w1", rng.choice(["w1", "W1"])))
    return texts


@pytest.mark.parametrize("seeds_at_once", [20_000, 7])
def test_kept_words_equal_a_full_search(spark, monkeypatch, seeds_at_once):
    monkeypatch.setattr(repeated_passages, "SEEDS_AT_ONCE", seeds_at_once)
    texts = built_texts()
    docs = odd_documents(spark, texts).withColumnRenamed("size", "kept")
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs.repartition(5)).collect()}
    assert [(got[i].words, got[i].kept) for i in range(len(texts))] == without_repeats(texts)
    for row in got.values():
        assert row.removed == sum(p.end - p.first for p in row.passages)
        assert all(p.end - p.first >= 20 for p in row.passages)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (1, text), (1, text), (2, text + " end"), (3, None)]
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.removed, r.kept) for r in got) == [(0, 0, text), (1, 30, ""), (1, 30, ""), (2, 30, "end"), (3, 0, "")]
    apart = [r for r in rows if r[0] is not None]
    got = repeated_passages.remove_repeats(spark.createDataFrame(apart, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.removed) for r in got) == [(1, 0), (1, 0), (2, 30), (3, 0)]
    assert repeated_passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
