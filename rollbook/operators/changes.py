"""Applying an ordered change feed to the roster, without a row-by-row loop.

A change is an ``insert``, ``update`` or ``delete`` with a ``seq`` that fixes its
place in the order of writes. Applied one by one, the rules are:

* a row with ``seq`` at or below the counter's ``last_seq`` is ``stale`` (already
  applied); a row whose op is not exactly one of the three, an update or delete
  without an id, or an insert naming an id is ``invalid``. Both are quarantined;
* an insert needs name, age and class non-null and non-empty, else it is
  ``skipped``; an admitted insert gets id ``last_id + k``, k its rank by seq among
  admitted inserts (``inserted``);
* an update or delete of an id that is not live at that moment is ``not_found``;
  an update with a null field is ``rejected``, else it replaces all three fields
  (``updated``); a delete removes the id for good (``deleted``).

Ids are never reused and an update never reads old values, so every id is live
over one interval of seq: it is born by the roster (before every change) or by
its insert, and dies at the first delete after its birth. That turns the loop
into set operations:

1. rank the admitted inserts by seq (global rank, see :mod:`ranking`);
2. ``births``: roster ids and new ids with their inserting seq;
3. ``deaths``: per id, the smallest delete seq after birth (an aggregate). Ids up to
   ``last_id`` were born before every change, so only deletes of newer ids are
   joined with the inserts;
4. join every keyed change to its id's interval, which decides its outcome;
5. the final roster is the old roster plus inserted rows, minus dead ids, with
   each id's last accepted update (``max_by`` over seq) replacing the whole row.

Every per-id step is either a partially aggregated group-by or a join salted
for hot ids, so one very active student does not end up in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.age import with_coerced_age
from rollbook.functions.fields import all_present, all_present_nonempty
from rollbook.operators.ranking import DEFAULT_HOT_ROWS, DEFAULT_ROWS_PER_BUCKET, hot_keys, rank_by, salted_join
from rollbook.schema import CHANGE_COLUMNS, ROSTER_COLUMNS
from rollbook.session import materialize

WRITE_OPS = ("insert", "update", "delete")
KEYED_OPS = ("update", "delete")
LONG_MIN = -(2**63)


@dataclass(frozen=True)
class ApplyOptions:
    """Tuning knobs; none of them changes a result."""

    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
    hot_rows: int = DEFAULT_HOT_ROWS
    checkpoint: bool = True


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per distinct change: rows equal in every column (nulls equal) count once.

    Repeated deliveries share seq and content, so this is also one row per seq.
    ``distinct`` is a hash aggregate keyed on the whole row, with a map-side
    partial step: even a change delivered millions of times is collapsed inside
    each map task before the shuffle.
    """
    return changes.select(*CHANGE_COLUMNS).distinct()


def quarantine_reason(last_seq: int | None, probe_ops: tuple[str, ...] = ()) -> Column:
    """Why a change must not be applied, or null for a valid change.

    ``stale`` (seq <= last_seq), ``bad_op`` (op not exactly insert, update or
    delete), ``missing_id`` (update or delete without id), ``id_on_insert``.
    ``probe_ops`` are extra keyed ops that only test whether an id is live.
    """
    op, key = F.col("op"), F.col("id")
    ops = WRITE_OPS + tuple(probe_ops)
    keyed = KEYED_OPS + tuple(probe_ops)
    stale = (F.col("seq") <= F.lit(last_seq)) if last_seq is not None else F.lit(False)
    return (
        F.when(stale, F.lit("stale"))
        .when(op.isNull() | ~op.isin(*ops), F.lit("bad_op"))
        .when(op.isin(*keyed) & key.isNull(), F.lit("missing_id"))
        .when((op == "insert") & key.isNotNull(), F.lit("id_on_insert"))
    )


def classify_changes(changes: DataFrame, last_seq: int | None, probe_ops: tuple[str, ...] = ()) -> DataFrame:
    """Distinct changes with ``reason`` (null when valid) and ``admitted`` for inserts."""
    return dedupe_changes(changes).withColumn("reason", quarantine_reason(last_seq, probe_ops)).withColumn(
        "admitted", (F.col("op") == "insert") & F.col("reason").isNull() & all_present_nonempty()
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """The stale and invalid changes, every column unchanged, with ``reason``."""
    return classified.where(F.col("reason").isNotNull()).select(*CHANGE_COLUMNS, "reason")


def require_insert_fields(changes: DataFrame) -> DataFrame:
    """``seq, admitted`` for every distinct change whose op is exactly ``insert``."""
    return (
        dedupe_changes(changes)
        .where(F.col("op") == "insert")
        .select("seq", all_present_nonempty().alias("admitted"))
    )


def check_update_fields(changes: DataFrame) -> DataFrame:
    """``seq, id, complete`` for every distinct update; empty strings count as present."""
    return (
        dedupe_changes(changes)
        .where(F.col("op") == "update")
        .select("seq", "id", all_present().alias("complete"))
    )


def assign_ids(classified: DataFrame, last_id: int, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
               admitted_count: int | None = None) -> DataFrame:
    """Admitted inserts with their new ``id``: last_id + rank by seq."""
    admitted = classified.where(F.col("admitted")).drop("id")
    ranked = rank_by(admitted, "seq", "_k", rows_per_bucket=rows_per_bucket, total=admitted_count)
    return ranked.withColumn("id", F.lit(last_id) + F.col("_k")).drop("_k")


def stored_rows(df: DataFrame, *keys: str) -> DataFrame:
    """``keys`` plus ``name, age, age_raw, class_name`` as stored, from submitted text fields."""
    typed = with_coerced_age(df.select(*keys, "name", "age", "class_name"))
    return typed.select(*keys, "name", "age", "age_raw", "class_name")


@dataclass
class ResolvedChanges:
    """Every distinct change with its outcome, plus the pieces later steps reuse."""

    classified: DataFrame  # distinct changes, reason, admitted
    applied: DataFrame  # seq, op, id, outcome, reason, name, age, class_name, logged_at
    last_id: int
    last_seq: int | None

    @property
    def outcomes(self) -> DataFrame:
        return self.applied.select("seq", "op", "id", "outcome")

    @property
    def quarantine(self) -> DataFrame:
        return quarantined(self.classified)

    def materialized(self) -> "ResolvedChanges":
        """The same result with ``applied`` written once, for callers that read it several times."""
        return ResolvedChanges(self.classified, materialize(self.applied, "applied"), self.last_id, self.last_seq)


def resolve_changes(
    roster: DataFrame,
    changes: DataFrame,
    last_id: int,
    last_seq: int | None,
    *,
    probe_ops: tuple[str, ...] = (),
    options: ApplyOptions = ApplyOptions(),
) -> ResolvedChanges:
    """Decide the outcome of every distinct change against ``roster``.

    ``last_seq=None`` treats no change as stale. ``probe_ops`` (such as a page
    view) are keyed changes that only report whether their id is live
    (``viewed``) and never alter a row. ``last_id`` must be at least every id in ``roster``.
    """
    classified = classify_changes(changes, last_seq, probe_ops)
    if options.checkpoint:
        # Every output below reads the distinct changes; cut the lineage once.
        classified = materialize(classified, "changes")
    keyed_ops = KEYED_OPS + tuple(probe_ops)
    is_keyed = F.col("reason").isNull() & F.col("op").isin(*keyed_ops)
    sizes = classified.agg(
        F.count(F.when(F.col("admitted"), 1)).alias("admitted"),
        F.count(F.when(is_keyed, 1)).alias("keyed"),
    ).collect()[0]

    valid = classified.where(F.col("reason").isNull())
    inserted = assign_ids(classified, last_id, options.rows_per_bucket, sizes["admitted"])
    skipped = valid.where((F.col("op") == "insert") & ~F.col("admitted"))
    keyed = classified.where(is_keyed)

    new_births = inserted.select("id", F.col("seq").alias("born_seq"))
    births = roster.select("id", F.lit(None).cast("long").alias("born_seq")).unionByName(new_births)
    hot = hot_keys(keyed, "id", options.hot_rows, sizes["keyed"])
    born_after = F.coalesce(F.col("born_seq"), F.lit(LONG_MIN))

    deletes = keyed.where(F.col("op") == "delete").select("id", "seq")
    of_new_ids = salted_join(deletes.where(F.col("id") > last_id), new_births, "id", hot, F.col("seq"))
    deaths = (
        deletes.where(F.col("id") <= last_id)
        .unionByName(of_new_ids.where(F.col("seq") > F.col("born_seq")).select("id", "seq"))
        .groupBy("id")
        .agg(F.min("seq").alias("died_seq"))
    )
    life = births.join(deaths, "id", "left").withColumn("_known", F.lit(True))

    judged = salted_join(keyed, life, "id", hot, F.col("seq"), how="left")
    live = (
        F.col("_known").isNotNull()
        & (F.col("seq") > born_after)
        & (F.col("died_seq").isNull() | (F.col("seq") <= F.col("died_seq")))
    )
    outcome = (
        F.when(~live, F.lit("not_found"))
        .when(F.col("op") == "delete", F.lit("deleted"))
        .when(F.col("op") == "update", F.when(all_present(), F.lit("updated")).otherwise(F.lit("rejected")))
        .otherwise(F.lit("viewed"))
    )
    fields = ["name", "age", "class_name", "logged_at"]
    applied = (
        classified.where(F.col("reason").isNotNull()).select(
            "seq", "op", "id",
            F.when(F.col("reason") == "stale", F.lit("stale")).otherwise(F.lit("invalid")).alias("outcome"),
            "reason", *fields,
        )
        .unionByName(skipped.select("seq", "op", F.lit(None).cast("long").alias("id"),
                                    F.lit("skipped").alias("outcome"), "reason", *fields))
        .unionByName(inserted.select("seq", "op", "id", F.lit("inserted").alias("outcome"), "reason", *fields))
        .unionByName(judged.select("seq", "op", "id", outcome.alias("outcome"), "reason", *fields))
    )
    return ResolvedChanges(classified, applied, last_id, last_seq)


def fold_changes(roster: DataFrame, applied: DataFrame) -> DataFrame:
    """The roster after the resolved changes: one row per live student.

    Inserted rows are added, deleted ids removed, and each id's last accepted
    update replaces name, age and class together (never column by column, so a
    new ``age_raw`` cannot sit beside an old ``age``).
    """
    new_rows = stored_rows(applied.where(F.col("outcome") == "inserted"), "id")
    dead = applied.where(F.col("outcome") == "deleted").select("id")
    chosen = (
        applied.where(F.col("outcome") == "updated")
        .groupBy("id")
        .agg(F.max_by(F.struct("name", "age", "class_name"), "seq").alias("u"))
        .select("id", "u.name", "u.age", "u.class_name")
    )
    latest = stored_rows(chosen, "id").select(
        "id", *[F.col(c).alias("u_" + c) for c in ROSTER_COLUMNS[1:]], F.lit(True).alias("_u")
    )
    alive = roster.select(*ROSTER_COLUMNS).unionByName(new_rows).join(dead, "id", "left_anti")
    found = alive.join(latest, "id", "left")
    replaced = F.col("_u").isNotNull()
    return found.select(
        "id",
        *[F.when(replaced, F.col("u_" + c)).otherwise(F.col(c)).alias(c) for c in ROSTER_COLUMNS[1:]],
    )


def without_deletes(applied: DataFrame, first_seq: int | None = None, last_seq: int | None = None) -> DataFrame:
    """Resolved changes without the deletes from ``first_seq`` to ``last_seq`` (None: no bound).

    Folding them brings those students back as they were: what named a student after
    its delete was not found, so its last accepted update is from before.
    """
    undone = F.col("outcome") == "deleted"
    if first_seq is not None:
        undone &= F.col("seq") >= first_seq
    if last_seq is not None:
        undone &= F.col("seq") <= last_seq
    return applied.where(~undone)


def next_counter(classified: DataFrame, last_id: int, last_seq: int | None) -> DataFrame:
    """One row: last_id grown by the admitted inserts, last_seq the highest seq seen."""
    highest = F.max("seq")
    seq = F.greatest(F.lit(last_seq), highest) if last_seq is not None else highest
    return classified.agg(
        (F.lit(last_id) + F.count(F.when(F.col("admitted"), 1))).cast("long").alias("last_id"),
        F.coalesce(seq, F.lit(last_seq if last_seq is not None else -1)).cast("long").alias("last_seq"),
    )


def outcome_counts(outcomes: DataFrame, names: list[str]) -> DataFrame:
    """Exactly one row per outcome name, 0 where none; the small names table is broadcast."""
    spark = outcomes.sparkSession
    all_names = spark.createDataFrame([(n,) for n in names], "outcome string")
    counted = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("changes"))
    return F.broadcast(all_names).join(counted, "outcome", "left").select(
        "outcome", F.coalesce(F.col("changes"), F.lit(0)).cast("long").alias("changes")
    )


def lifecycles(roster: DataFrame, applied: DataFrame) -> DataFrame:
    """Per id live at any point: born_seq (null for roster ids), died_seq, updated, rejected."""
    per_id = (
        applied.where(F.col("outcome").isin("inserted", "deleted", "updated", "rejected"))
        .groupBy("id")
        .agg(
            F.min(F.when(F.col("outcome") == "inserted", F.col("seq"))).alias("born_seq"),
            F.min(F.when(F.col("outcome") == "deleted", F.col("seq"))).alias("died_seq"),
            F.count(F.when(F.col("outcome") == "updated", 1)).alias("updated"),
            F.count(F.when(F.col("outcome") == "rejected", 1)).alias("rejected"),
            F.max(F.when(F.col("outcome") == "inserted", F.lit(True))).alias("_new"),
        )
    )
    ids = roster.select("id").unionByName(per_id.where(F.col("_new")).select("id"))
    return ids.join(per_id, "id", "left").select(
        "id",
        "born_seq",
        "died_seq",
        F.coalesce("updated", F.lit(0)).cast("long").alias("updated"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
    )


def changed_students(before: DataFrame, after: DataFrame) -> DataFrame:
    """``id, change`` for ids added, removed or changed (null-safe, byte for byte)."""
    b = before.select("id", *[F.col(c).alias("b_" + c) for c in ROSTER_COLUMNS[1:]], F.lit(True).alias("_b"))
    a = after.select("id", *[F.col(c).alias("a_" + c) for c in ROSTER_COLUMNS[1:]], F.lit(True).alias("_a"))
    same = F.lit(True)
    for c in ROSTER_COLUMNS[1:]:
        same = same & F.col("b_" + c).eqNullSafe(F.col("a_" + c))
    change = (
        F.when(F.col("_b").isNull(), F.lit("added"))
        .when(F.col("_a").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return b.join(a, "id", "full").select("id", change.alias("change")).where(F.col("change").isNotNull())
