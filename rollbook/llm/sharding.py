"""Cutting a corpus into shards that each hold the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.ordering import place_of_key, shuffle_key, with_running_total
from rollbook.session import materialize

#: Bytes that a stored row needs besides its text.
ROW_OVERHEAD = 16


def interleave_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign every document a shard and a slot so that each shard is a small copy of the corpus.

    Proportional stratified interleaving: the rows of each source are shuffled by a
    seeded hash and ranked, a row's fractional rank is (rank + the source's start in
    [0, 1)) / rows of its source, and all rows sorted by fractional rank are cut into ``shards`` runs
    whose row counts differ by at most one.

    Takes ``doc_id``, ``source`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``source``, ``size`` (UTF-8 bytes plus
    ``ROW_OVERHEAD``), ``text_crc32``, ``shard`` and ``slot`` (0, 1, ... in each
    shard). A null text counts as no bytes, null sources form one source, repeated
    rows are placed one by one, and an empty table gives no rows.
    """
    rows = materialize(
        docs.select(
            "doc_id",
            "source",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
            shuffle_key(seed, F.col("doc_id"), F.col("text")).alias("key"),
        ),
        "shard-rows",
    )
    total = rows.count()
    ranked = with_running_total(
        rows, "rank", F.lit(1), place_of_key(F.col("key")), ["key", "doc_id", "text_crc32"], total, within="source"
    )
    # Each source starts at a place of its own, or all sources of one row would meet in the middle.
    per_source = rows.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("_rows")).withColumn(
        "_start", place_of_key(shuffle_key(seed, F.col("_source"))))
    placed = materialize(
        ranked.join(per_source, F.col("source").eqNullSafe(F.col("_source"))).select(
            *ranked.columns, ((F.col("rank") + F.col("_start")) / F.col("_rows")).alias("fraction")
        ),
        "shard-fractions",
    )
    order = ["fraction", "source", "rank"]
    positioned = with_running_total(placed, "position", F.lit(1), F.col("fraction"), order, total)
    # Whole-number arithmetic: the first position of a shard is ceil(shard * total / shards).
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        positioned.withColumn("shard", shard)
        .withColumn("slot", F.col("position") - first)
        .select("doc_id", "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot")
    )
