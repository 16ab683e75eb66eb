"""Fill-in-the-middle rewriting against cuts made with a regular expression."""

import hashlib
import random
import re

import numpy as np

from subrev.llm import fill_in_middle as fim
from tests.llm.corpus_rows import ODD_TEXTS, odd_documents


def rewritten(doc_id, text, percent=100, suffix_first=50, seed=7):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
    p, m, s = ("".join(lines[x:y]) for x, y in ((0, a), (a, b), (b, None)))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    if draws[3] % 100 < suffix_first:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def texts():
    rng = random.Random(3)
    shared = "".join(rng.choice("ab é\n🙂") for _ in range(6000))
    built = [shared, "own start\n" + shared, shared[500:] + "\nown end", "\n", "\n\n", "one line\n", "no end", "a\nb",
             "has <P> inside\n", "<M>", "\n" * 3000, "<", "P>\n<S"]
    return [*ODD_TEXTS, *built]


def test_outputs_and_way_back(spark):
    rows = texts()
    docs = odd_documents(spark, rows).withColumn("output", fim.F.lit("other column"))
    for percent in (100, 40):
        out = fim.fill_in_middle(docs, percent, seed=7)
        got = {r.doc_id: r for r in out.withColumn("back", fim.restore_text(fim.F.col("output"), fim.F.col("form"))).collect()}
        for i, text in enumerate(rows):
            assert tuple(got[i])[1:6] == rewritten(i, text or "", percent)
            assert got[i].back == (text or "")
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_chunks_follow_content(monkeypatch):
    monkeypatch.setattr(fim, "BYTES_AT_ONCE", 700)  # so that texts span several steps
    rng = random.Random(4)
    passage = "".join(rng.choice("abcdefgh é\n") for _ in range(20_000)).encode()
    memory, cut = fim.ChunkMemory(), []
    for text in (passage, b"in front\n" + passage):
        borders = fim.chunk_borders(np.frombuffer(text, np.uint8))
        assert borders[-1] == len(text)
        cut.append({text[a:b] for a, b in zip([0, *borders], borders, strict=False)})
        fim.find_cuts(text, (1, 2), memory)
    assert len(cut[0]) > 5 and len(cut[0] & cut[1]) >= len(cut[0]) - 1
    assert len(memory) == len(cut[0] | cut[1])
