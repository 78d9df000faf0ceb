"""Name search, listing pages and counts.

A single search is a filter whose pattern folds to a constant, so Catalyst can
simplify it (a term without wildcards becomes ``Contains``). A short list of terms
is answered with one literal condition per term in a single pass.

A long list is joined through pieces of three letters. Every name that a term finds
holds all pieces between the term's wildcards, so the names are joined by
equality on the term's rarest piece and only those are tested against its pattern.
Terms without such a piece (very short ones, or mostly wildcards) are broadcast in
slices of a checked size and tested against every name.

Totals come from aggregates (a scalar subquery for a page, a group-by for many
terms), never from a window over the whole table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.age import age_shown
from rollbook.operators.parallel import spread
from rollbook.functions.text import fold_ascii, name_matches, term_predicate, term_regex
from rollbook.session import materialize

# Terms broadcast in one slice of a multi-term search.
MAX_BROADCAST_TERMS = 10_000
# Term lists up to this size are searched with literal patterns, compiled once per task.
MAX_LITERAL_TERMS = 2_000
# Letters in the pieces through which long term lists find their names.
PIECE = 3


def search_name(roster: DataFrame, term: str | None) -> DataFrame:
    """Roster rows whose name the search ``term`` finds; null or empty keeps all."""
    if not term:
        return roster
    return roster.where(name_matches("name", term))


def listing(rows: DataFrame) -> DataFrame:
    """Rows as the listing shows them: id, name, age as text, class."""
    return rows.select("id", "name", age_shown().alias("age_shown"), "class_name")


def edit_view(rows: DataFrame) -> DataFrame:
    """Rows as the edit form shows them: name, age as text, class (no id)."""
    return rows.select("name", age_shown().alias("age_shown"), "class_name")


def with_total(rows: DataFrame) -> DataFrame:
    """``rows`` with ``total``, their count, on every row (a one-shot scalar subquery)."""
    total = rows.select(F.count(F.lit(1))).scalar()
    return rows.select("*", total.alias("total"))


def search_page(roster: DataFrame, term: str | None) -> DataFrame:
    """The main page for ``term``: matching rows as listed, each with the page total."""
    return with_total(listing(search_name(roster, term)))


def count_students(roster: DataFrame) -> DataFrame:
    """One row: ``total``, the number of roster rows."""
    return roster.agg(F.count(F.lit(1)).cast("long").alias("total"))


def term_slices(terms: DataFrame, term_id: str, size: int) -> list[DataFrame]:
    """Cut ``terms`` into slices of about ``size`` rows at most.

    Slices are taken by a hash of the term key into twice as many slices as the
    count strictly needs, so even an unlucky slice stays near ``size``.
    """
    count = terms.count()
    if count <= size:
        return [terms]
    slices = 2 * math.ceil(count / size)
    sliced = terms.withColumn("_slice", F.pmod(F.xxhash64(F.col(term_id)), F.lit(slices)))
    return [sliced.where(F.col("_slice") == i).drop("_slice") for i in range(slices)]


def _literal_matches(names: DataFrame, terms: list[tuple[int, str | None]], key_type) -> DataFrame:
    """Pairs for a short list of terms, each pattern a literal compiled once per task."""
    hits = [F.when(term_predicate(F.col("_folded"), term), F.lit(term_id).cast(key_type))
            for term_id, term in terms]
    return (
        names.select("id", F.explode(F.array(*hits)).alias("term_id"))
        .where(F.col("term_id").isNotNull())
        .select("term_id", "id")
    )


def _literal_counts(names: DataFrame, terms: list[tuple[int, str | None]], key_type) -> DataFrame:
    """``term_id, total`` in one aggregate pass: one conditional count per term, no pairs."""
    counts = [F.count_if(term_predicate(F.col("_folded"), term)).alias(f"c{i}")
              for i, (_, term) in enumerate(terms)]
    wide = names.agg(*counts)
    pairs = ", ".join(f"CAST({term_id} AS {key_type.simpleString()}), c{i}" for i, (term_id, _) in enumerate(terms))
    return wide.selectExpr(f"stack({len(terms)}, {pairs}) AS (term_id, total)")


def _small_term_list(terms: DataFrame):
    """The terms as a list when there are at most MAX_LITERAL_TERMS of them, else None."""
    probe = terms.select("term_id", "term").limit(MAX_LITERAL_TERMS + 1).collect()
    if len(probe) > MAX_LITERAL_TERMS:
        return None
    return [(r["term_id"], r["term"]) for r in probe]


def _pieces(text: Column) -> Column:
    """The distinct runs of ``PIECE`` characters in a text; the lookahead lets them overlap."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{PIECE}}}))"), F.lit(1)))


def match_many(names: DataFrame, terms: DataFrame, max_broadcast_terms: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """All columns of ``names`` and ``term_id`` for every pair that matches, for long term lists.

    ``names`` holds the names ASCII-folded as ``_folded``; ``terms`` has ``term_id`` (unique) and ``term``.
    """
    fixed = F.split(fold_ascii(F.coalesce(F.col("term"), F.lit(""))), "[%_]+")
    patterns = materialize(terms.select(
        "term_id", term_regex(F.col("term")).alias("_pattern"),
        F.array_distinct(F.flatten(F.transform(fixed, _pieces))).alias("_pieces")), "patterns")
    wanted = patterns.select("term_id", F.explode("_pieces").alias("_piece"))
    held = names.withColumn("_piece", F.explode(_pieces(F.col("_folded"))))
    # Names are counted only for pieces that a term asks for, with a partial count per task.
    uses = held.select("_piece").join(wanted.select("_piece").distinct(), "_piece").groupBy("_piece").agg(
        F.count(F.lit(1)).alias("_uses"))
    # A term with a piece that no name holds finds nothing.
    rarest = wanted.join(uses, "_piece", "left").groupBy("term_id").agg(
        F.min(F.struct(F.coalesce("_uses", F.lit(0)).alias("_uses"), "_piece")).alias("_rarest"))
    sought = materialize(
        patterns.join(rarest.where("_rarest._uses > 0"), "term_id").select("term_id", "_pattern", "_rarest._piece"), "sought")
    matches = F.rlike(F.col("_folded"), F.col("_pattern"))
    found = held.join(sought, "_piece").where(matches).select("term_id", *names.columns)
    others = patterns.where(F.size("_pieces") == 0).select("term_id", "_pattern")
    for part in term_slices(others, "term_id", max_broadcast_terms):
        found = found.unionByName(names.join(F.broadcast(part), matches).select("term_id", *names.columns))
    return found


def search_many(roster: DataFrame, terms: DataFrame, max_broadcast_terms: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """``term_id, id`` for every pair of term and roster row it finds.

    A term list of up to ``MAX_LITERAL_TERMS`` rows (checked with a bounded
    ``limit``) becomes literal patterns, which Spark compiles once per task
    instead of once per pair. A longer list goes through :func:`match_many`.
    """
    names = spread(roster.select("id", fold_ascii(F.col("name")).alias("_folded")))
    key_type = terms.schema["term_id"].dataType
    listed = _small_term_list(terms)
    if listed == []:
        return names.select(F.lit(None).cast(key_type).alias("term_id"), "id").limit(0)
    if listed is not None:
        return _literal_matches(names, listed, key_type)
    return match_many(names, terms, max_broadcast_terms).select("term_id", "id")


def count_matches(roster: DataFrame, terms: DataFrame, max_broadcast_terms: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """``term_id, term, total`` for every term, 0 where nothing matches.

    A short term list is counted in a single aggregate pass with one
    conditional count per term, so no pair is ever materialised. A long list
    goes through :func:`search_many`, and its pairs are counted in the stage that
    finds them: only one partial count per term and task is shuffled.
    """
    listed = _small_term_list(terms)
    if listed:
        names = spread(roster.select(fold_ascii(F.col("name")).alias("_folded")))
        totals = _literal_counts(names, listed, terms.schema["term_id"].dataType)
    else:
        pairs = search_many(roster, terms, max_broadcast_terms)
        totals = pairs.groupBy("term_id").agg(F.count(F.lit(1)).alias("total"))
    return terms.join(totals, "term_id", "left").select(
        "term_id", "term", F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total")
    )


def estimate_match_counts(
    roster: DataFrame,
    terms: DataFrame,
    *,
    rel_error: float = 0.05,
    abs_share: float = 0.001,
    z: float = 6.0,
    seed: int = 17,
) -> DataFrame:
    """``term_id, estimate`` of each term's count from a Bernoulli sample.

    Allowed error per term: ``rel_error * exact + abs_share * rows``. A sample of
    fraction p gives an unbiased count with variance ``exact * (1 - p) / p``; p is
    chosen so that z standard deviations stay inside the allowance for every
    possible count, the worst being ``exact = abs_share / rel_error * rows``.
    When p would exceed one half the count is exact (p = 1). Null or empty
    terms get the row count itself.
    """
    rows = roster.count()
    if rows == 0:
        return terms.select("term_id", F.lit(0.0).alias("estimate"))
    worst = abs_share / rel_error * rows
    allowance = rel_error * worst + abs_share * rows
    # variance(p) = worst * (1 - p) / p <= (allowance / z) ** 2
    bound = (allowance / z) ** 2
    fraction = 1.0 if bound <= 0 else min(1.0, worst / (bound + worst))
    if fraction > 0.5:
        fraction = 1.0  # sampling most of the rows saves little: count exactly
    sample = roster if fraction >= 1.0 else roster.sample(fraction=fraction, seed=seed)
    counted = count_matches(sample, terms)
    everything = F.col("term").isNull() | (F.col("term") == "")
    scaled = F.least(F.col("total") / F.lit(fraction), F.lit(float(rows)))
    return counted.select(
        "term_id",
        F.when(everything, F.lit(float(rows))).otherwise(scaled).cast("double").alias("estimate"),
    )
