"""Corpus pipeline: from raw documents to token ids.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)``, where
``folder`` holds the side tables (labels, benchmark), and returns a DataFrame that
is written as Parquet and read again as the next stage's documents:

1. toxicity: documents that score as toxic go;
2. near duplicates: one row of each group stays, the one with the smallest id;
3. decontamination: documents that hold a benchmark passage go;
4. secrets: found secrets are replaced by a mark, the documents stay;
5. tokens: texts become token ids.

All stages but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subrev.llm import bpe, decontamination, near_duplicates, secret_scan, toxicity
from subrev.session import work_dir

ITEM_WORDS = 3

def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    lexicon = toxicity.learn_lexicon(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.toxicity_of(F.col("text"), lexicon) < toxicity.TOXIC_FROM)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``row``, a unique number, since ids may repeat or be NULL, and ``doc`` with all columns of the document.

    Written once, so that numbers stay."""
    target = f"{work_dir(spark, 'numbered')}/rows"
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    numbered.write.option("compression", "zstd").parquet(target)
    return spark.read.parquet(target)


def _without(rows: DataFrame, spare: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose number is not in ``spare``.

    The numbers to leave out become bitmaps of one bit per row, which every task gets, so no text is shuffled."""
    bitmaps = spare.groupBy(F.bitmap_bucket_number("row").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("row")).alias("bits"))
    place = F.bitmap_bit_position("row")
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_spare = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return rows.withColumn("bucket", F.bitmap_bucket_number("row")).join(
        F.broadcast(bitmaps), "bucket", "left").where(~is_spare).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without words are linked with nothing and stay. A row without an id stays only if its group has no id."""
    rows = _numbered(spark, docs)
    groups = near_duplicates.near_duplicate_groups(rows.select("row", "doc.text"), doc_id="row").withColumnRenamed("doc_id", "row")
    shared = groups.where("component_id <> row").select("component_id").distinct()
    members = groups.join(shared, "component_id").select("component_id", "row").join(rows.select("row", "doc.doc_id"), "row")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"].alias("first"))
    spare = members.join(first, "component_id").where("row <> first").select("row")
    return _without(rows, spare)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Benchmark items of fewer than ``ITEM_WORDS`` words, such as "Yes", say nothing about a document and are left out."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    items = items.where(F.size(decontamination.literal_words(F.col("text"))) >= ITEM_WORDS)
    rows = _numbered(spark, docs)
    leaks = decontamination.find_leaks(rows.select("row", "doc.text"), items, doc_id="row")
    return _without(rows, leaks.select(F.col("doc_id").alias("row")))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    others = [c for c in docs.columns if c != "text"]
    held = docs.select(F.struct(*others).alias("others"), "doc_id", "text")
    found = secret_scan.scan_versions(held, f"{work_dir(spark, 'blob-ledger')}/ledger", path="doc_id")
    return secret_scan.redact_secrets(found).select("others.*", "text").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return bpe.encode_texts(docs, bpe.tokenizer_file(None, "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's output is kept in the checkpoint folder."""
    target = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
