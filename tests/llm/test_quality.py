"""Quality scores of documents whose labels were held out."""

import numpy as np
import pytest

from subrev.llm import quality_cotraining
from tests.conftest import sf_dir
from tests.llm.corpus_rows import odd_documents


def held_out_accuracy(spark, docs, labels, **bounds):
    held = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"
    model = quality_cotraining.learn_quality(docs, labels.where(f"not {held}"), **bounds)
    rows = quality_cotraining.score_quality(docs, model).join(labels.where(held), "doc_id").collect()
    return np.mean([(r.score >= 0.5) == r.quality for r in rows])


@pytest.mark.parametrize("good, bad", [("山水花鸟风月诗书", "买卖赚钱快来点击"), (["письмо", "дорога", "солнце"], ["скидка", "купите", "деньги"])])
def test_held_out_texts_in_other_scripts(spark, good, bad):
    # Made-up texts: both kinds have the same lengths and layout, and share half of their words.
    rng = np.random.default_rng(3)
    quality = rng.integers(0, 2, 500).tolist()
    sign = "" if isinstance(good, str) else " "
    texts = [sign.join(rng.choice([*(good if y else bad), *good, *bad], 40)) for y in quality]
    docs = odd_documents(spark, texts)
    labels = spark.createDataFrame(list(enumerate(quality))[:300], "doc_id long, quality int")
    assert held_out_accuracy(spark, docs, labels, max_exchanged=20) > 0.9


def test_held_out_corpus_labels(spark):
    docs, labels = (spark.read.parquet(f"{sf_dir('sf0.01')}/{name}.parquet") for name in ("documents", "labels"))
    assert held_out_accuracy(spark, docs, labels.where("quality is not null").select("doc_id", "quality")) > 0.88


def test_without_labels_or_documents(spark):
    docs, labels = odd_documents(spark), spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    model = quality_cotraining.learn_quality(docs, labels)
    assert {r.score for r in quality_cotraining.score_quality(docs, model).collect()} == {0.5}
    some = spark.createDataFrame([(1, 1), (1, 0), (99, 0)], "doc_id long, quality int")
    model = quality_cotraining.learn_quality(docs, some)
    assert quality_cotraining.score_quality(docs, model).count() == docs.count()
    assert quality_cotraining.score_quality(docs.limit(0), quality_cotraining.learn_quality(docs.limit(0), some)).count() == 0
