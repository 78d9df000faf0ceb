"""Jobs over the change feed: validation, id assignment, applying and auditing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.age import with_coerced_age
from rollbook.operators import changes as C
from rollbook.operators.ranking import next_in_key, rank_by
from rollbook.schema import OUTCOME_NAMES, ROSTER_COLUMNS
from rollbook.session import copies_discarded, materialize, new_job_dir
from rollbook.sources.store import RosterStore, RosterVersion
from rollbook.sources.tables import counter_values, read_change_log, read_counter, read_roster

# Runs of a batched backfill unless a run's size is given. Each run rewrites the roster, so their number is fixed.
DEFAULT_RUNS = 4


def _inputs(spark: SparkSession, tables_dir: str):
    roster = read_roster(spark, tables_dir)
    last_id, last_seq = counter_values(read_counter(spark, tables_dir))
    return roster, read_change_log(spark, tables_dir), last_id, last_seq


def _resolve(spark: SparkSession, tables_dir: str, reread: bool = False) -> tuple[DataFrame, C.ResolvedChanges]:
    """Roster and resolved feed; with ``reread`` the outcome table is materialized once."""
    roster, changes, last_id, last_seq = _inputs(spark, tables_dir)
    resolved = C.resolve_changes(roster, changes, last_id, last_seq)
    return roster, resolved.materialized() if reread else resolved


def apply_to_store(
    store: RosterStore,
    roster: DataFrame,
    changes: DataFrame,
    last_id: int,
    last_seq: int | None,
    batch_id: int | None = None,
    probe_ops: tuple[str, ...] = (),
    options: C.ApplyOptions = C.ApplyOptions(),
) -> tuple[RosterVersion, DataFrame]:
    """Apply ``changes`` to ``roster`` and save the result as a new version of ``store``.

    Order of writes: the quarantined rows and one outcome per change (the
    version's side tables), then the new rows, folded from the outcomes as
    written, then the counter, which commits the version. Returns the version
    and its outcome table.
    """
    with copies_discarded():
        resolved = C.resolve_changes(roster, changes, last_id, last_seq, probe_ops=probe_ops, options=options)
        pending = store.begin()
        pending.write("quarantine", resolved.quarantine)
        applied = pending.write("outcomes", resolved.applied)
        rows = C.fold_changes(roster, applied)
        counter = C.next_counter(resolved.classified, last_id, last_seq)
        return pending.commit(rows, counter, batch_id), applied


def dedupe_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct change (repeated deliveries removed)."""
    return C.dedupe_changes(read_change_log(spark, tables_dir))


def coerce_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every distinct submitted age text is stored: age, or the text kept aside."""
    texts = read_change_log(spark, tables_dir).select(F.col("age").alias("age_text")).distinct()
    return with_coerced_age(texts, "age_text", "age", "age_raw").select("age_text", "age", "age_raw")


def require_insert_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which inserts are admitted and which are skipped for a missing or empty field."""
    return C.require_insert_fields(read_change_log(spark, tables_dir))


def check_update_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which updates carry all three fields and which are rejected for a null."""
    return C.check_update_fields(read_change_log(spark, tables_dir))


def quarantine_changes(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Stale and invalid change rows with the reason, written to their own table."""
    _, changes, _, last_seq = _inputs(spark, tables_dir)
    path = target or new_job_dir(spark, "quarantine")
    C.quarantined(C.classify_changes(changes, last_seq)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, id`` for every admitted insert: last_id + its rank by seq."""
    _, changes, last_id, last_seq = _inputs(spark, tables_dir)
    classified = materialize(C.classify_changes(changes, last_seq), "changes")
    return C.assign_ids(classified, last_id).select("seq", "id")


def insert_students(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Append the admitted inserts under new ids and save; other changes are ignored."""
    roster, changes, last_id, last_seq = _inputs(spark, tables_dir)
    classified = materialize(C.classify_changes(changes, last_seq), "changes")
    new_rows = C.stored_rows(C.assign_ids(classified, last_id), "id")
    grown = roster.select(*ROSTER_COLUMNS).unionByName(new_rows)
    counter = classified.agg(
        (F.lit(last_id) + F.count(F.when(F.col("admitted"), 1))).alias("last_id"),
        F.lit(last_seq).alias("last_seq"),
    )
    store = RosterStore(spark, store_root or new_job_dir(spark, "insert_students"))
    return store.read_rows(store.save(grown, counter))


def update_students(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply the feed's updates to stored students (whole rows; never an insert) and save."""
    roster, changes, last_id, last_seq = _inputs(spark, tables_dir)
    updates = C.dedupe_changes(changes).where(
        (F.col("seq") > last_seq) & (F.col("op") == "update") & F.col("id").isNotNull()
    )
    complete = updates.where(F.col("name").isNotNull() & F.col("age").isNotNull() & F.col("class_name").isNotNull())
    # The last complete update per id (aggregated first, so a hot id collapses map-side),
    # then only ids that are stored.
    latest = (
        complete.groupBy("id")
        .agg(F.max_by(F.struct("seq", "name", "age", "class_name"), "seq").alias("u"))
        .join(roster.select("id"), "id", "left_semi")
        .select("id", "u.seq", F.lit("updated").alias("outcome"), "u.name", "u.age", "u.class_name")
    )
    rows = C.fold_changes(roster, latest)
    store = RosterStore(spark, store_root or new_job_dir(spark, "update_students"))
    return store.read_rows(store.save(rows, (last_id, last_seq)))


def delete_students(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Remove the students named by the feed's deletes, for good, and save."""
    roster, changes, last_id, last_seq = _inputs(spark, tables_dir)
    doomed = (
        C.dedupe_changes(changes)
        .where((F.col("seq") > last_seq) & (F.col("op") == "delete") & F.col("id").isNotNull())
        .select("id")
        .distinct()
    )
    store = RosterStore(spark, store_root or new_job_dir(spark, "delete_students"))
    return store.read_rows(store.save(roster.join(doomed, "id", "left_anti"), (last_id, last_seq)))


def apply_change_log(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply the whole feed in seq order, save the new version, and read the roster back."""
    roster, changes, last_id, last_seq = _inputs(spark, tables_dir)
    store = RosterStore(spark, store_root or new_job_dir(spark, "apply_change_log"))
    version, _ = apply_to_store(store, roster, changes, last_id, last_seq)
    return store.read_rows(version)


def restore_removed_students(spark: SparkSession, tables_dir: str, first_seq: int | None = None,
                             last_seq: int | None = None, store_root: str | None = None) -> DataFrame:
    """Apply the feed but bring back students deleted by its changes ``first_seq`` to ``last_seq``.

    They keep their ids and the fields stored just before the delete. Without bounds
    every deleted student comes back. The result is saved as a new version.
    """
    roster, changes, last_id, counter_seq = _inputs(spark, tables_dir)
    resolved = C.resolve_changes(roster, changes, last_id, counter_seq)
    store = RosterStore(spark, store_root or new_job_dir(spark, "restore_removed_students"))
    pending = store.begin()
    applied = pending.write("outcomes", resolved.applied)
    rows = C.fold_changes(roster, C.without_deletes(applied, first_seq, last_seq))
    return store.read_rows(pending.commit(rows, C.next_counter(resolved.classified, last_id, counter_seq)))


def change_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, op, id, outcome`` for every distinct change of the feed."""
    _, resolved = _resolve(spark, tables_dir)
    return resolved.outcomes


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one row per outcome with the number of changes that had it."""
    _, resolved = _resolve(spark, tables_dir)
    return C.outcome_counts(resolved.outcomes, OUTCOME_NAMES)


def next_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counter saved beside the roster after the feed is applied."""
    _, changes, last_id, last_seq = _inputs(spark, tables_dir)
    return C.next_counter(C.classify_changes(changes, last_seq), last_id, last_seq)


def student_lifecycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id: the seq that created it, the seq that deleted it, and its update counts."""
    roster, resolved = _resolve(spark, tables_dir, reread=True)
    return C.lifecycles(roster, resolved.applied)


def changed_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids the feed added, removed or changed, for an incremental export."""
    roster, resolved = _resolve(spark, tables_dir, reread=True)
    # Only students that an applied change names can differ.
    named = resolved.applied.where(F.col("outcome").isin("inserted", "updated", "deleted")).select("id").distinct()
    before = roster.join(named, "id", "left_semi")
    return C.changed_students(before, C.fold_changes(before, resolved.applied))


def roster_as_of_seq(spark: SparkSession, tables_dir: str, as_of_seq: int | None = None) -> DataFrame:
    """The roster as it stood right after change ``as_of_seq``.

    By default the audit point is halfway between the counter's last_seq and
    the feed's highest seq.
    """
    roster, changes, last_id, last_seq = _inputs(spark, tables_dir)
    if as_of_seq is None:
        highest = changes.agg(F.max("seq")).collect()[0][0]
        as_of_seq = last_seq if highest is None else (last_seq + max(highest, last_seq)) // 2
    resolved = C.resolve_changes(roster, changes.where(F.col("seq") <= as_of_seq), last_id, last_seq)
    return C.fold_changes(roster, resolved.materialized().applied)


def run_boundaries(changes: DataFrame, last_seq: int, rows_per_run: int | None) -> list[int]:
    """Highest seq of each run but the last, in runs of ``rows_per_run`` distinct valid changes above ``last_seq``.

    Without a size, the changes are cut into ``DEFAULT_RUNS`` equal runs.

    A bounded list (one value per run) reaches the driver; the runs themselves
    are read later by seq range, which the Parquet scan prunes by statistics.
    """
    with copies_discarded():
        valid = materialize(C.classify_changes(changes, last_seq).where(F.col("reason").isNull()).select("seq"), "runs")
        total = valid.count()
        rows_per_run = rows_per_run or max(1, -(-total // DEFAULT_RUNS))
        # The last run takes all that is left, so no cut is needed where it ends.
        ends = rank_by(valid, "seq", "_r").where((F.col("_r") % rows_per_run == 0) & (F.col("_r") < total))
        return sorted(r["seq"] for r in ends.select("seq").collect())


def apply_in_runs(
    spark: SparkSession,
    store: RosterStore,
    roster: DataFrame,
    changes: DataFrame,
    last_id: int,
    last_seq: int,
    rows_per_run: int | None = None,
) -> RosterVersion:
    """Apply the feed run by run, saving after each; resumes after the last saved run.

    Valid changes above ``last_seq`` are cut in seq order into runs of
    ``rows_per_run``; a stale or invalid row goes with the run whose seq range
    holds it (the last run takes everything above the last cut). On restart only
    what lies above the store's saved last_seq is cut and applied, so the size of a
    run may change and the feed may have grown meanwhile.
    """
    if store.latest() is None:
        store.save(roster, (last_id, last_seq), batch_id=-1)
    version = store.latest()
    done = -1 if version.batch_id is None else version.batch_id
    if done >= 0:
        changes = changes.where(F.col("seq") > version.last_seq)
        if changes.isEmpty():
            return version
    cuts = run_boundaries(changes, version.last_seq, rows_per_run)
    lower = None
    for run, upper in enumerate(cuts + [None], done + 1):
        in_run = changes
        if lower is not None:
            in_run = in_run.where(F.col("seq") > lower)
        if upper is not None:
            in_run = in_run.where(F.col("seq") <= upper)
        lower = upper
        version, _ = apply_to_store(store, store.read_rows(version), in_run,
                                    version.last_id, version.last_seq, batch_id=run)
    return version


def apply_change_log_in_batches(spark: SparkSession, tables_dir: str, rows_per_run: int | None = None,
                                store_root: str | None = None) -> DataFrame:
    """Backfill the feed in consecutive seq runs, saving after each run."""
    roster, changes, last_id, last_seq = _inputs(spark, tables_dir)
    store = RosterStore(spark, store_root or new_job_dir(spark, "apply_in_batches"))
    return store.read_rows(apply_in_runs(spark, store, roster, changes, last_id, last_seq, rows_per_run))


def _utc_day(time: str):
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined changes per UTC day and reason, to watch the health of the feed."""
    _, changes, _, last_seq = _inputs(spark, tables_dir)
    rows = C.quarantined(C.classify_changes(changes, last_seq))
    return rows.groupBy(_utc_day("logged_at").alias("day"), "reason").agg(F.count(F.lit(1)).alias("changes"))


def enrolment_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students added and removed per UTC day, and the number enrolled after it.

    Days follow ``logged_at``. The running number is a window over one row per day.
    """
    roster, resolved = _resolve(spark, tables_dir)
    counted = resolved.applied.where(F.col("outcome").isin("inserted", "deleted")).groupBy(
        _utc_day("logged_at").alias("day")
    ).agg(F.count_if(F.col("outcome") == "inserted").alias("added"), F.count_if(F.col("outcome") == "deleted").alias("removed"))
    so_far = F.sum(F.col("added") - F.col("removed")).over(Window.partitionBy(F.lit(0)).orderBy("day"))
    return counted.select("day", "added", "removed", (F.lit(roster.count()) + so_far).alias("students"))


def student_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state each student was stored in, and from which change to which it held."""
    roster, resolved = _resolve(spark, tables_dir, reread=True)
    events = roster.select("id", F.lit(C.LONG_MIN).alias("at")).unionByName(
        resolved.applied.where(F.col("outcome").isin("inserted", "updated", "deleted")).select("id", F.col("seq").alias("at")))
    spans = materialize(next_in_key(events, "id", "at", "to_seq"), "spans")
    stored = C.stored_rows(resolved.applied.where(F.col("outcome").isin("inserted", "updated")), "id", "seq")
    first = roster.join(spans.where(F.col("at") == C.LONG_MIN).select("id", "to_seq"), "id").select(
        "id", F.lit(None).cast("long").alias("from_seq"), "to_seq", *ROSTER_COLUMNS[1:])
    # A change's seq is unique, so one very active student is spread over the join's tasks.
    later = stored.join(spans.select(F.col("at").alias("seq"), "to_seq"), "seq").select(
        "id", F.col("seq").alias("from_seq"), "to_seq", *ROSTER_COLUMNS[1:])
    return first.unionByName(later)


def roster_versions_diff(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                         versions: tuple[int, int] | None = None) -> DataFrame:
    """Students added, removed or changed between two saved roster versions.

    ``versions`` are two version numbers of the store at ``store_root``. Without them
    the feed is applied in two halves to a new store, and its two versions compared.
    """
    store = RosterStore(spark, store_root or new_job_dir(spark, "roster_versions"))
    if versions is None:
        roster, changes, last_id, last_seq = _inputs(spark, tables_dir)
        highest = max(changes.agg(F.max("seq")).first()[0] or last_seq, last_seq)
        middle = (last_seq + highest) // 2
        older, _ = apply_to_store(store, roster, changes.where(F.col("seq") <= middle), last_id, last_seq)
        newer, _ = apply_to_store(
            store, store.read_rows(older), changes.where(F.col("seq") > middle), older.last_id, older.last_seq)
    else:
        older, newer = map(store.version, versions)
    return C.changed_students(store.read_rows(older), store.read_rows(newer))
