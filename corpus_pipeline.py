"""From a raw corpus to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one before
it kept. All but the last return the columns of ``docs``. Stages are written as
Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.jobs import GOOD_FROM, SOURCE_WEIGHTS, read_documents, read_labels
from rollbook.llm.mixing import mix_sources
from rollbook.llm.packing import pack_documents
from rollbook.llm.quality import quality_score, train_quality_model
from rollbook.llm.repeats import remove_repeats
from rollbook.llm.shingle_join import join_similar_texts
from rollbook.session import materialize


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, as its changed texts have it."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, longer if ``docs`` has such a column, whatever its case."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects.

    Null and empty texts are scored like others. Repeated rows share their fate, as
    the text alone decides. An empty table gives no rows.
    """
    model = train_quality_model(docs, read_labels(spark, tables_dir))
    return docs.where(quality_score(F.col("text"), model) >= GOOD_FROM)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates.

    Documents that link with nothing stay, empty ones included; of repeated rows one
    stays. A document without an id stays if no other has its text, else one of them
    does; near copies of it are not looked for. An empty table gives no rows.
    """
    key, kept_id, kept_key = (_unused(docs, c) for c in ("_key", "_kept_id", "_kept_key"))
    kept = (
        join_similar_texts(docs).where("doc_id = class_id")
        .select(F.col("doc_id").alias(kept_id), F.col("text_key").alias(kept_key)).distinct())
    keyed = docs.withColumn(key, F.xxhash64("text"))
    named, unnamed = keyed.where("doc_id is not null"), keyed.where("doc_id is null")
    first = named.join(
        kept, (F.col("doc_id") == F.col(kept_id)) & (F.col(key) == F.col(kept_key))).dropDuplicates(["doc_id", key])
    # The next stage would cut copies of a text from all of them.
    single = unnamed.where("text != ''").dropDuplicates([key]).join(named.select(key), key, "left_anti")
    empty = unnamed.where("coalesce(text, '') = ''")
    return first.select(*docs.columns).union(single.select(*docs.columns)).union(empty.select(*docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur elsewhere; a character that is cut in two goes too.

    Every row stays, if need be with an empty text. Null texts stay null. Repeated
    rows lose what they share, so copies are to be dropped before. An empty table
    gives no rows.
    """
    key, cut_key, kept = (_unused(docs, c) for c in ("_key", "_cut_key", "_kept"))
    cut = remove_repeats(docs, whole_characters=True).select(F.col("text_key").alias(cut_key), F.col("kept").alias(kept))
    joined = docs.withColumn(key, F.xxhash64("text")).join(cut, F.col(key) == F.col(cut_key), "left")
    return _recounted(joined.withColumn("text", F.coalesce(kept, "text")).select(*docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take and repeat documents so that the sources have their target weights.

    A null source is a source of its own. Texts without words, null and empty
    ones included, are left out. Repeated rows share what is taken. An empty table gives no rows.
    """
    return _recounted(mix_sources(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens.

    A null or empty text is packed as its end mark alone, repeated rows as documents
    of their own. An empty table gives no sequences.
    """
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near-duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
