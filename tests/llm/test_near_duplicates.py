"""Near-duplicate groups and connected components against brute force."""

import random

from subrev.llm.components import connected_components
from subrev.llm.near_duplicates import _shingled, near_duplicate_groups
from tests.llm.corpus_rows import ODD_TEXTS, odd_documents


def shingles(text):
    letters = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for space in "\t\n\x0b\x0c\r":
        text = text.replace(space, " ")
    words = [w for w in text.translate(letters).split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def smallest_reachable(nodes, linked):
    found = {}
    for start in sorted(nodes):
        todo = [] if start in found else [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += [other for other in nodes if other not in found and linked(node, other)]
    return found


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for _ in range(6):  # chains of texts that drift apart, with a shared passage and copies
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 30, 120]))]
        for _ in range(8):
            texts += [" ".join(words), " ".join(words).upper()]
            words[rng.randrange(len(words))] = "new"
    sets = [shingles(t or "") for t in texts]
    want = smallest_reachable(range(len(texts)), lambda a, b: sets[a] and sets[b] and (
        100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])))
    got = near_duplicate_groups(odd_documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_components_in_one_task_and_by_joins(spark):
    rng = random.Random(7)
    links = [(i, i + 1) for i in range(20)] + [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(40)]
    pairs = set(links) | {(b, a) for a, b in links}
    nodes = {a for a, b in pairs if a != b}
    want = smallest_reachable(nodes, lambda a, b: (a, b) in pairs)
    rows = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    for limit in (1000, 0):
        assert {r.node: r.component for r in connected_components(rows, limit).collect()} == want


def test_first_shingles_of_copies_are_listed_once(spark):
    texts = ["one text that was copied word for word many times"] * 50 + ["and one more text that nobody else ever wrote"]
    docs = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "doc_id long, body binary").coalesce(1)
    rows = _shingled(docs).collect()
    assert [r.doc_id for r in rows if r.firsts is not None] == [0, 50]
    assert len({r["class"] for r in rows}) == 2
