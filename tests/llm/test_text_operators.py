"""Chat formatting, secrets, toxicity, tokens, shards, leaks and neighbours against plain Python."""

import hashlib
import re
import uuid

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subrev.llm import bpe, chat_format, decontamination, permutation_index, secret_scan, sharding, token_files, toxicity
from subrev.session import work_dir
from tests.conftest import sf_dir
from tests.llm.corpus_rows import ODD_TEXTS, odd_documents


def table(spark, name):
    return spark.read.parquet(f"{sf_dir('sf0.01')}/{name}.parquet")


def test_formatted_chats_read_back(spark):
    # Made-up chat turns: control strings in texts, odd roles, NULLs and a repeated row.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "[\\INST] \\ </s>"), (2, 1, "assistant", None),
             (2, 0, "user", ""), (3, 0, "tool] x", " [/ROLE] "), (3, 1, None, "a"), (3, 1, None, "a"), (None, None, None, None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in chat_format.format_chats(rows).select(
        "*", chat_format.read_chats(chat_format.F.col("formatted")).alias("read")).collect()}
    for conv in {t[0] for t in turns}:
        own = sorted(((t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == conv))
        assert [(r.role, r.text) for r in out[conv].read] == [t[1:] for t in own]
        assert "".join(s.text for s in out[conv].segments) == out[conv].formatted
    assert [out[c].order_ok for c in (1, 2, 3)] == [True, True, False]
    assert out[1].formatted.count("[INST]") == 1
    digest = {r.conv_id: r for r in chat_format.formatted_digest(rows).collect()}
    assert digest[1].loss_sha256 == hashlib.sha256(b"[\\INST] \\ </s>").hexdigest()
    assert chat_format.format_chats(rows.limit(0)).count() == 0


def secrets_in(text):
    found = []
    for k, rule in enumerate(secret_scan.SECRET_RULES):
        found += [(m.start(), k, m.end(), rule.kind) for m in re.finditer(rule.pattern, text or "")
                  if len(m[rule.group]) >= rule.min_chars]
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found)]


def test_secret_spans_and_ledger(spark):
    # Made-up credentials, some too short, nested or next to wide characters.
    texts = [*ODD_TEXTS, "🙂 password = 'hunter22' token:abc secret=token:abcdefgh", "AKIA" + "Q7" * 9 + " AKIASHORT",
             "ab" * 14 + "g" + "0f" * 11, "API_KEY=\"x/y+z==_1\" apikey=1 " * 3, "passwd=abc\npasswd=abcdef"]
    docs = odd_documents(spark, texts)
    ledger = f"{work_dir(spark, 'ledger-test')}/ledger"
    got = {r.doc_id: r.spans for r in secret_scan.secrets_digest(secret_scan.scan_versions(docs, ledger, "doc_id")).collect()}
    assert got == {i: ",".join(secrets_in(t)) for i, t in enumerate(texts)}
    before = spark.read.parquet(ledger).count()
    secret_scan.scan_versions(docs, ledger, "doc_id")
    assert spark.read.parquet(ledger).count() == before == len({t or "" for t in texts})
    extra = secret_scan.SecretRule("pin", r"pin=([0-9]+)", 1, 4)
    more = secret_scan.scan_versions(odd_documents(spark, [*texts, "pin=12345"]), ledger, "doc_id",
                                     rules=(*secret_scan.SECRET_RULES, extra))
    assert more.where("exists(secrets, s -> s.kind = 'pin')").count() == 1
    redacted = secret_scan.redact_secrets(more).where("text like '%[SECRET]%'").select("doc_id", "text").collect()
    assert redacted and all(not secrets_in(r.text) for r in redacted)
    documents = table(spark, "documents")
    found = secret_scan.secrets_digest(secret_scan.scan_versions(documents, f"{ledger}-2", "doc_id"))
    want = {r.doc_id: ",".join(secrets_in(r.text)) for r in documents.collect()}
    assert {r.doc_id: r.spans for r in found.collect()} == want and any(want.values())


def test_toxicity_on_held_out_labels(spark):
    held = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"
    docs, labels = table(spark, "documents"), table(spark, "labels")
    lexicon = toxicity.learn_lexicon(docs, labels.where(f"not {held}"))
    scored = toxicity.score_toxicity(docs, lexicon).join(labels.where(held), "doc_id").collect()
    right = sum((r.score >= 0.3) == bool(r.toxic) for r in scored)
    assert right / len(scored) > 0.9  # a few labels are set at random
    odd = toxicity.score_toxicity(odd_documents(spark), lexicon).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.learn_lexicon(docs, labels.limit(0)).weights == {}


def test_rare_insults_in_a_large_sample(spark):
    # Made-up words; the rare one stands only in rows that come late in the order of the sample.
    ranked = spark.range(20_000).selectExpr("id as doc_id", "row_number() over (order by xxhash64(id), id) as place")
    rows = ranked.selectExpr("doc_id", "place between 15000 and 15005 or place % 50 = 0 as toxic", """case
        when place between 15000 and 15005 then 'zonkbrain' when place % 50 = 0 then 'muppet' else 'good day' end as text""")
    lexicon = toxicity.learn_lexicon(rows.select("doc_id", "text"), rows.selectExpr("doc_id", "cast(toxic as int) as toxic"))
    assert toxicity.hit_weight(lexicon.automaton(), "a zonkbrain") > 0


def test_folding_and_exceptions():
    automaton = toxicity.Lexicon({"clown": 2.0, "idiot": 3.0}, (0, 1, 1)).automaton()
    assert toxicity.hit_weight(automaton, "An 1d10t, a сlоwn!") == 5.0  # digits and Cyrillic letters
    assert toxicity.hit_weight(automaton, "a clown fish, subclown") == 0


@pytest.fixture(scope="module")
def vocabulary():
    import tiktoken

    path = bpe.tokenizer_file(None, "byte_bpe_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    return path, ranks, tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_token_ids_offsets_and_round_trip(spark, vocabulary):
    path, ranks, encoding = vocabulary
    encoded = bpe.encode_texts(odd_documents(spark), path, offsets=True)
    for row in bpe.decode_tokens(encoded, path).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
        assert [*row.starts] == sorted(row.starts) and (not row.ends or row.ends[-1] == len(text))


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(list(" \n\t\x1c\x85aé'sß1٣🙂中.!İΣ́​<|>"))))
def test_word_by_word_encoding_equals_whole(text):
    word, whole = _encoders()
    assert word.encode(text) == np.array(word.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert whole[0].encode(text) == np.array(whole[1].encode_ordinary(text), "<u4").tobytes()


def test_every_character_is_encoded_like_the_library():
    word = _encoders()[0]
    for c in map(chr, [*range(1, 0xD800), *range(0xE000, 0x20000)]):
        for text in (c, f"a{c}b"):
            got = np.frombuffer(word.encode(text), "<u4").tolist()
            assert got == word.tokenizer.encode(text, add_special_tokens=False).ids, hex(ord(c))


def test_remembered_words_and_pieces_are_bounded_together(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 60)
    encoder = bpe.TextEncoder(bpe.model_from_ranks(bpe.read_ranks(bpe.tokenizer_file(None, "byte_bpe_50k.tiktoken"))))
    for n in range(200):
        encoder.encode(f"word w{n}")
        assert len(encoder) + len(encoder.known) <= 60 + 4


_MADE = []


def _encoders():
    if not _MADE:
        import tiktoken

        ranks = bpe.read_ranks(bpe.tokenizer_file(None, "byte_bpe_50k.tiktoken"))
        with open(bpe.tokenizer_file(None, "word_bpe_49k.json"), encoding="utf-8") as file:
            _MADE.extend([token_files.WordEncoder(file.read()), (
                bpe.TextEncoder(bpe.model_from_ranks(ranks)),
                tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}))])
    return _MADE


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=300))
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert token_files.unpack_block(memoryview(token_files.pack_block(ids)), 0).tolist() == ids.tolist()


def test_token_files_in_order(spark):
    from tokenizers import Tokenizer

    path = bpe.tokenizer_file(None, "word_bpe_49k.json")
    target = work_dir(spark, "token-test")
    token_files.write_token_files(odd_documents(spark), path, target, 2, files=3)
    rows = token_files.read_token_files(spark, target).orderBy("doc_id").collect()
    tokenizer, at = Tokenizer.from_file(path), 0
    for row, text in zip(rows, ODD_TEXTS, strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (np.frombuffer(row.token_ids, "<u4").tolist(), row.start) == (want, at)
        at += len(want)
    token_files.write_token_files(odd_documents(spark, ["only one"]), path, target, 2, files=1)
    assert [(r.doc_id, r.start) for r in token_files.read_token_files(spark, target).collect()] == [(0, 0)]
    nameless = spark.createDataFrame([(None, "text")], "doc_id long, text string")
    with pytest.raises(Exception, match="without an id"):
        token_files.write_token_files(nameless, path, work_dir(spark, "token-test"), 2)
    empty = work_dir(spark, "token-test")
    token_files.write_token_files(odd_documents(spark, []), path, empty, 2)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_shards_are_even_and_gapless(spark):
    texts = [*ODD_TEXTS, *["one very common text"] * 500, *[f"text {i} " * (i % 50) for i in range(800)]]
    rows = sharding.write_shards(odd_documents(spark, texts), f"{work_dir(spark, 'shard-test')}/{uuid.uuid4().hex}", 5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(5)]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)
    for s in range(5):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sharding.assign_shards(odd_documents(spark, []), 4).count() == 0


def test_leaks_with_other_values(spark):
    # Made-up questions: a copy, one with other values, and a clean text.
    item = "Yesterday Anna bought 3 apples for 5 dollars and gave 3 apples to her friend Ben before walking home."
    other = "He said: yesterday Maria bought 7 apples for 9 euros and gave 7 apples to her friend Tom before walking home. End"
    docs = odd_documents(spark, [*ODD_TEXTS, f"Before. {item} After.", other, "Nothing of this is in any test at all, honestly, not one bit."])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    n = len(ODD_TEXTS)
    assert {(r.doc_id, r.item_id, r.exact) for r in found} == {(n, 7, True), (n + 1, 7, False)}


def leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    return {(r.doc_id, r.item_id, r.exact) for r in found}


def test_leaks_of_items_full_of_numbers(spark):
    # Made-up questions: a copy, one with other values, one with values mixed up, and a column of numbers.
    texts = ["Try this. If 3 x 4 = 12 and 5 x 6 = 30, what is 7 x 8? Good.", "If 2 x 9 = 18 and 4 x 5 = 20, what is 3 x 7?",
             "If 2 x 2 = 2 and 2 x 2 = 2, what is 2 x 2?", "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16"]
    assert leaks(spark, texts, ["If 3 x 4 = 12 and 5 x 6 = 30, what is 7 x 8?"]) == {(0, 0, True), (1, 0, False)}


def test_leaks_of_short_passages_at_every_place(spark):
    # Made-up texts: passages and whole items of eight words and fewer, moved on by one word at a time.
    items = ["seven green birds sat quietly near the river bank", "Who wrote the old song?", "anna has 3 pears and 2 apples",
             "What is 7 x 8?", "", "?!"]
    passages = ["green birds sat quietly near the river bank", "who wrote the old song", "anna has 5 pears and 4 apples",
                "what is 7 x 8", "what is 6 x 9", ""]
    texts = [f"{'so ' * k}{p} then" for p in passages for k in range(5)]
    found = {(5 * p + k, p, p != 2) for p in range(4) for k in range(5)}
    assert leaks(spark, texts, items) == found


def test_leaks_in_other_case(spark):
    # Made-up question whose every window holds a name, and one with hardly a word besides its values.
    items = ["In May Anna met Ben and Carl in Rome while Dora saw Emil in Bonn with Fred.", "So 3 4 5 6 Anna Ben 7 8 9"]
    texts = [change(item) for item in items for change in (str.lower, str.upper, str)]
    assert leaks(spark, texts, items) == {(k, k // 3, True) for k in range(6)}


def test_neighbours_recall_and_ties(spark):
    vectors = table(spark, "embeddings")
    rows = vectors.collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    hits = 0
    found = permutation_index.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).collect()
    for query in sorted({r.query_id for r in found}):
        distance = np.sqrt(((x - x[ids == query][0]) ** 2).sum(1))
        best = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:10]
        hits += len({ids[i] for i in best} & {r.vec_id for r in found if r.query_id == query})
    assert hits / len(found) >= 0.9
    nan = float("nan")
    few = spark.createDataFrame([(0, [1.0, 0.0]), (5, [1.0, 1.0]), (3, [1.0, 1.0]), (4, [0.0, 0.0]), (6, None), (7, [nan, 1.0])],
                                "vec_id long, embedding array<float>")
    got = permutation_index.nearest_neighbours(few, few.where("vec_id in (0, 4)")).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [(0, 1, 3, 1.0), (0, 2, 5, 1.0)]
