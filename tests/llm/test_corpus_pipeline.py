"""Stages of the corpus pipeline on rows with repeated and missing ids."""

import corpus_pipeline
from subrev.llm import toxicity
from subrev.session import work_dir
from tests.conftest import sf_dir


def test_rows_with_repeated_and_missing_ids(spark):
    # Made-up texts: one id for copies and for another text, copies without an id, and a benchmark passage without one.
    copied, other = "a text that was copied word for word several times", "something else that nobody ever wrote down before"
    leaked = "the old captain counted nine grey seals on the northern shore"
    rows = [(1, copied), (1, copied), (1, other), (None, copied), (None, copied), (0, copied), (None, leaked), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    want = [(0, copied), (1, other), (None, leaked), (None, None)]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(want, key=str)
    folder = work_dir(spark, "pipeline-test")
    spark.createDataFrame([(5, leaked)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    want.remove((None, leaked))
    assert sorted(map(tuple, corpus_pipeline.drop_leaked(spark, left, folder).collect()), key=str) == sorted(want, key=str)


def test_texts_are_not_shuffled_to_drop_documents(spark):
    # Made-up texts, half of them copies.
    docs = spark.range(2000).selectExpr("id AS doc_id", "concat('a made up text about the number ', id % 1000) AS text")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in left.collect()) == list(range(1000))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert "BroadcastHashJoin" in joins[0]


def test_toxic_documents_go_and_clean_ones_stay(spark, monkeypatch):
    held = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"
    docs, labels = (spark.read.parquet(f"{sf_dir('sf0.01')}/{name}.parquet") for name in ("documents", "labels"))
    lexicon = toxicity.learn_lexicon(docs, labels.where(f"not {held}"))
    monkeypatch.setattr(toxicity, "learn_lexicon", lambda *_: lexicon)
    clean = docs.join(labels.where(f"{held} and toxic = 0").select("doc_id").distinct(), "doc_id")
    left = corpus_pipeline.drop_toxic(spark, clean, sf_dir("sf0.01")).count()
    assert left / clean.count() > 0.95
    doubtful = toxicity.Lexicon({}, (-0.4, 0.0, 0.0))  # gives every text a score of 0.4
    monkeypatch.setattr(toxicity, "learn_lexicon", lambda *_: doubtful)
    assert corpus_pipeline.drop_toxic(spark, clean, sf_dir("sf0.01")).count() == 0


def test_other_columns_and_short_items(spark):
    # Made-up rows: columns named like those that the operators add, a credential, and a benchmark item of one word.
    names = ["score", "_text", "blob", "secrets", "_row", "row", "doc", "others", "component_id", "body", "found"]
    rows = [(1, "Yes, the old captain sailed north", *names), (2, "password=hunter22 and nothing more", *names), (3, None, *names)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{n} string" for n in names)]))
    folder = work_dir(spark, "pipeline-test")
    spark.createDataFrame([(5, "Yes"), (6, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    want = [*map(tuple, rows)]
    want[1] = (2, "[SECRET] and nothing more", *names)
    for given, result in ((docs, want), (docs.limit(0), [])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            given = stage(spark, given, folder)
            assert given.columns == docs.columns
        assert sorted(map(tuple, given.collect()), key=str) == result
        assert corpus_pipeline.tokenize(spark, given, folder).count() == len(result)
