"""The operators applied to the corpus tables of a folder.

Every function takes ``(spark, folder)``, reads the Parquet tables ``documents``,
``labels``, ``embeddings``, ``benchmark`` or ``conversations`` there, and returns
ids with digests or counts of what the operator made of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subrev.llm import (bpe, decontamination, fill_in_middle, near_duplicates, permutation_index, quality_cotraining,
                        repeated_passages, secret_scan, sharding, token_files, toxicity)
from subrev.session import work_dir

SHARDS = 40
END_OF_DOCUMENT = 2
FILL_IN_SEED = 7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _held_out() -> Column:
    """A quarter of the documents, whose labels no model is fitted on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether to keep it."""
    docs = _table(spark, folder, "documents")
    model = quality_cotraining.learn_quality(docs, _table(spark, folder, "labels").where(~_held_out()))
    return quality_cotraining.score_quality(docs, model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("keep"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind and all spans."""
    found = secret_scan.scan_versions(_table(spark, folder, "documents"), f"{work_dir(spark, 'blob-ledger')}/ledger", path="doc_id")
    return secret_scan.secrets_digest(found)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows for every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    return permutation_index.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is held out."""
    held_out = _held_out()
    docs = _table(spark, folder, "documents")
    lexicon = toxicity.learn_lexicon(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the text decoded from them."""
    ranks = bpe.tokenizer_file(None, "byte_bpe_50k.tiktoken")
    encoded = bpe.encode_texts(_table(spark, folder, "documents"), ranks)
    return bpe.decode_tokens(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written to shards of equal size, read back with shard and slot."""
    written = sharding.write_shards(_table(spark, folder, "documents"), f"{work_dir(spark, 'shards')}/data", SHARDS)
    return written.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                          F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, read back with each document's place."""
    target = work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), bpe.tokenizer_file(None, "word_bpe_49k.json"),
                                  target, END_OF_DOCUMENT)
    return token_files.read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rewritten for fill-in-the-middle training, and the text restored from that."""
    moved = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"), seed=FILL_IN_SEED)
    restored = fill_in_middle.restore_text(F.col("output"), F.col("form"))
    return moved.select("doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    kept = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", F.col("words").alias("n_words"), F.col("removed").alias("n_removed"),
                       F.sha2("kept", 256).alias("kept_sha256"))
