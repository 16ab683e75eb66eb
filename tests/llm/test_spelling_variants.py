"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from subrev.llm import spelling_variants
from tests.llm.corpus_rows import odd_documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def grouped(counts, min_chars=6, min_count=5, times=5):
    known = {w: n for w, n in counts.items() if len(w) >= min_chars and n >= min_count}
    form, result = {}, {}
    near = {w: [o for o in known if one_edit(w, o)] for w in known}
    for w, others in near.items():
        best = min(others, key=lambda o: (-known[o], o), default=None)
        form[w] = best if best and known[best] >= times * known[w] else None
    for w in known:
        root = w
        while form[root]:
            root = form[root]
        result[w] = (form[w], root, known[w], len(near[w]), known.get(form[w]))
    return result


def counted_words():
    """Made-up words in chains of edits, with umlauts, repeated letters, long ones and many that share a beginning."""
    rng = random.Random(2)
    words = ["aaaaaa", "aaaaaaa", "aaaaaaaa", "ababab", "bababa", "x" * 300, "x" * 299, "größer", "grösser", "größers"]
    for _ in range(12):
        word = "".join(rng.choice("abcé") for _ in range(rng.randrange(5, 9)))
        for _ in range(25):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "b", "çd"]) + word[at + rng.randrange(2):]
            words.append(word)
    words += ["common" + "".join(rng.choice("ab") for _ in range(rng.randrange(6))) for _ in range(80)]
    return Counter({w: rng.choice([3, 5, 6, 25, 31, 160, 900]) for w in words if w})


@pytest.mark.parametrize(("block", "tile"), [(4096, 512), (5, 2)])
def test_groups_equal_all_pairs(spark, monkeypatch, block, tile):
    monkeypatch.setattr(spelling_variants, "BLOCK", block)
    if block < 10:
        monkeypatch.setattr(spelling_variants, "_compare", small_tiles(tile))
    counts = counted_words()
    rows = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n int").selectExpr(
        "word", "explode(sequence(1, n)) as near")
    got = {r.word: tuple(r)[1:] for r in spelling_variants.spelling_variants(rows).collect()}
    assert got == grouped(counts)


def small_tiles(tile):
    compare = spelling_variants._compare

    def compare_small(batches):
        from subrev.llm import spelling_variants as module

        before, module.TILE = module.TILE, tile
        yield from compare(batches)
        module.TILE = before

    return compare_small


def test_words_of_texts(spark):
    docs = odd_documents(spark, [None, "", "Déjà-vu ÀB x2y", "A×b İI"])
    assert sorted(spelling_variants.text_words(docs).collect()) == [
        (2, "déjà"), (2, "vu"), (2, "x"), (2, "y"), (2, "Àb"), (3, "a×b"), (3, "i")]
    assert spelling_variants.spelling_variants(spelling_variants.text_words(docs.limit(0))).count() == 0
