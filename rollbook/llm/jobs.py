"""The training-data operators over a tables folder, as jobs of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.byte_bpe import decode_tokens, encode_text, vocabulary_file
from rollbook.llm.fill_in_middle import fill_in_middle, restore_text
from rollbook.llm.mixing import take_to_targets
from rollbook.llm.packing import pack_documents
from rollbook.llm.quality import quality_score, train_quality_model
from rollbook.llm.repeats import remove_repeats
from rollbook.llm.sharding import interleave_into_shards
from rollbook.llm.shingle_join import join_similar_texts
from rollbook.llm.toxicity import toxicity_score, train_toxicity_model
from rollbook.llm.vectors import near_duplicate_vectors

SHARDS = 40
#: Weights of the sources, in code point order and repeating.
SOURCE_WEIGHTS = [1, 2, 3]
#: From these scores on, a document counts as good and as toxic.
GOOD_FROM, TOXIC_FROM = 0.3, 0.7


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of equal counts (``law`` is ``rows``) and equal mixture."""
    placed = interleave_into_shards(read_documents(spark, tables_dir), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near-duplicates and how many others it is linked with directly."""
    return join_similar_texts(read_documents(spark, tables_dir)).select("doc_id", "class_id", "n_links")


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, from a model that has not seen the labels of a fifth of them (``held_out``)."""
    docs, held_out = read_documents(spark, tables_dir), _fold(F.col("doc_id"), 5) == 0
    model = train_quality_model(docs, read_labels(spark, tables_dir).where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's direct links at cosine 0.9 and its connected component."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing all repeated 200-byte strings leaves of every document, as counts and a digest."""
    docs = read_documents(spark, tables_dir)
    cut = remove_repeats(docs).select("text_key", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    whole = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.sha2(text, 256).alias("whole_sha256"))
    return whole.join(cut, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with sources weighted 1, 2, 3, 1, ... takes."""
    return take_to_targets(read_documents(spark, tables_dir), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken")


def pack_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1,024 tokens."""
    return pack_documents(read_documents(spark, tables_dir))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, from a model that has not seen the labels of a third of them (``held_out``)."""
    docs, held_out = read_documents(spark, tables_dir), _fold(F.col("doc_id"), 3) == 1
    model = train_toxicity_model(docs, read_labels(spark, tables_dir).where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the bytes decoded from them."""
    path = vocabulary_file(tokenizer_dir)
    encoded = read_documents(spark, tables_dir).select("doc_id", encode_text(F.col("text"), path).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_tokens(F.col("ids"), path), 256).alias("decoded_sha256"))


def fill_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut for filling in its middle, with digests of the output and of the text read back."""
    moved = fill_in_middle(read_documents(spark, tables_dir))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
