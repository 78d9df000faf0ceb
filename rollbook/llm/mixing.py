"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.ordering import place_of_key, shuffle_key, with_running_total
from rollbook.session import materialize

#: One word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: No source is repeated more often than this.
MAX_EPOCHS = 3


def count_words(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``source_size``, a row per source. Sources in code
    point order (null last) weigh ``weights``, repeating, and share the sum of all
    sizes. A target above ``max_epochs`` times its source is cut to that and the
    rest is shared again among the others by weight. That ends where every open
    source gets the same words per unit of weight, so it is found in one sorted
    pass: sources close in ascending order of limit per weight.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("nth") % len(weights) + 1).cast("int"))
    weighed = (
        sizes.withColumn("nth", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    )
    closing = everything.orderBy(F.col("limit") / F.col("weight"), "nth")
    earlier, later = closing.rowsBetween(Window.unboundedPreceding, -1), closing.rowsBetween(0, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    ) / F.sum("weight").over(later)
    return (
        weighed.withColumn("level", level)
        .withColumn("open_level", F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level")))
        .withColumn("common", F.first("open_level", ignorenulls=True).over(
            closing.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select(
            "source",
            "source_size",
            F.least(F.col("limit"), F.coalesce(F.col("common") * F.col("weight"), F.col("limit"))).alias("target"),
        )
    )


def take_to_targets(docs: DataFrame, weights: list[int], seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    Documents get hash-random keys; inside each source they are put in key order
    over ranges of keys, running word totals are summed across the ranges, and the
    source is cut at its exact budget. A budget above the source's size takes whole
    epochs first. The document on the cut gives only its first words.

    Takes ``doc_id``, ``source`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``source``, ``key`` (with ``doc_id``, the
    same for rows of equal text only), ``size``, ``source_size``, ``target`` and
    ``taken`` (words, repeats counted). Null and empty texts have size 0 and are
    never taken; null sources form one source; repeated rows count one by one; an
    empty table gives no rows. Equal input gives an equal mix.
    """
    rows = materialize(
        docs.select(
            "doc_id",
            "source",
            shuffle_key(seed, F.col("doc_id"), F.col("text")).alias("key"),
            count_words(F.col("text")).alias("size"),
        ),
        "mix-rows",
    )
    placed = with_running_total(
        rows, "before", F.col("size"), place_of_key(F.col("key")), ["key", "doc_id", "size"], rows.count(), within="source"
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights).withColumnRenamed("source", "_source")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as long) div source_size")).otherwise(0)
    rest = budget - F.col("epochs") * F.col("source_size")
    return (
        placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("epochs", epochs)
        .withColumn("taken", F.col("epochs") * F.col("size") + F.greatest(
            F.lit(0).cast("long"), F.least(F.col("size"), rest - F.col("before"))))
        .select("doc_id", "source", "key", "size", "source_size", "target", "taken")
    )


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its first ``words`` words."""
    rest = F.element_at(F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+", words + 1), -1)
    return F.substr(text, F.lit(1), F.length(text) - F.length(rest))


def mix_sources(docs: DataFrame, weights: list[int], seed: int = 0) -> DataFrame:
    """The mixed corpus itself: the rows of ``docs`` as often as the mix takes them.

    A document taken 2.4 times comes twice whole and once cut after 40% of its
    words. Repeated rows share what they take evenly. All columns of ``docs`` are
    kept. See ``take_to_targets``.
    """
    own = [f"_own_{i}" for i in range(len(docs.columns))]
    taken = (
        take_to_targets(docs, weights, seed)
        .groupBy(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), "size")
        .agg(F.expr("sum(taken) div count(*)").alias("taken"))
        .where("taken > 0")
    )
    kept = docs.toDF(*own).withColumns({
        "_text": F.col(own[docs.columns.index("text")]), "_doc": F.col(own[docs.columns.index("doc_id")])})
    keyed = kept.withColumn("_row", shuffle_key(seed, F.col("_doc"), F.col("_text")))
    copies = keyed.join(taken, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_row") == F.col("_key"))).withColumn(
        "_words", F.explode(F.expr(
            "concat(array_repeat(size, cast(taken div size as int)),"
            " if(taken % size > 0, array(taken % size), array()))")))
    text = F.when(F.col("_words") < F.col("size"), first_words(F.col("_text"), F.col("_words").cast("int"))).otherwise(
        F.col("_text"))
    return copies.select(*[
        (text if name == "text" else F.col(mine)).alias(name) for name, mine in zip(docs.columns, own, strict=True)])
