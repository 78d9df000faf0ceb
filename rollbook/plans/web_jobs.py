"""Jobs over the front end's raw request log."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import changes as C
from rollbook.operators import web as W
from rollbook.schema import ROSTER_COLUMNS
from rollbook.session import copies_discarded, new_job_dir
from rollbook.sources.store import RosterStore
from rollbook.sources.tables import counter_values, read_counter, read_roster, read_web_requests


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.parse_web_requests(read_web_requests(spark, tables_dir))


def parse_web_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request classified by route, with its id, search term and form fields."""
    return _parsed(spark, tables_dir).drop("received_at")


def extract_form_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, age and class of every posted form, by their exact keys."""
    return W.extract_form_fields(read_web_requests(spark, tables_dir))


def web_requests_to_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log's register, edit and remove requests as a typed change feed."""
    return W.requests_to_changes(_parsed(spark, tables_dir))


def web_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the front end did with every request when the log is replayed in order."""
    roster = read_roster(spark, tables_dir)
    last_id, _ = counter_values(read_counter(spark, tables_dir))
    parsed = _parsed(spark, tables_dir)
    return W.request_outcomes(parsed, W.replay_requests(roster, parsed, last_id))


def replay_web_requests(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the roster by replaying every write of the log; save outcomes, rows, counter."""
    roster = read_roster(spark, tables_dir)
    last_id, last_seq = counter_values(read_counter(spark, tables_dir))
    parsed = _parsed(spark, tables_dir)
    store = RosterStore(spark, store_root or new_job_dir(spark, "replay_web_requests"))
    with copies_discarded():
        resolved = W.replay_requests(roster, parsed, last_id)
        pending = store.begin()
        # Every later table reads the outcomes as written, so the log is resolved once.
        resolved = replace(resolved, applied=pending.write("outcomes", resolved.applied))
        pending.write("request_outcomes", W.request_outcomes(parsed, resolved))
        rows = C.fold_changes(roster, resolved.applied)
        # last_seq belongs to the change feed's order, which a log replay does not advance.
        counter = C.next_counter(resolved.classified, last_id, None).select(
            "last_id", F.lit(last_seq).cast("long").alias("last_seq"))
        return store.read_rows(pending.commit(rows, counter))


def register_students(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Add the students posted through the registration form; save the grown roster."""
    roster = read_roster(spark, tables_dir)
    last_id, last_seq = counter_values(read_counter(spark, tables_dir))
    store = RosterStore(spark, store_root or new_job_dir(spark, "register_students"))
    pending = store.begin()
    added = pending.write("registered", W.register_students(_parsed(spark, tables_dir), last_id))
    grown = roster.select(*ROSTER_COLUMNS).unionByName(added.select(*ROSTER_COLUMNS))
    counter = added.agg((F.lit(last_id) + F.count(F.lit(1))).alias("last_id"), F.lit(last_seq).alias("last_seq"))
    pending.commit(grown, counter)
    return added


def edit_students(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply the edit-form submissions to stored students; save the edited roster."""
    roster = read_roster(spark, tables_dir)
    last_id, last_seq = counter_values(read_counter(spark, tables_dir))
    store = RosterStore(spark, store_root or new_job_dir(spark, "edit_students"))
    pending = store.begin()
    edited = pending.write("edits", W.edit_students(roster, _parsed(spark, tables_dir)))
    pending.commit(C.fold_changes(roster, W.applied_edits(edited)), (last_id, last_seq))
    return edited


def remove_students(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply the removal requests to the stored roster; save it without those ids."""
    roster = read_roster(spark, tables_dir)
    last_id, last_seq = counter_values(read_counter(spark, tables_dir))
    store = RosterStore(spark, store_root or new_job_dir(spark, "remove_students"))
    pending = store.begin()
    removed = pending.write("removals", W.remove_students(roster, _parsed(spark, tables_dir)))
    pending.commit(roster.join(removed.select("id"), "id", "left_anti"), (last_id, last_seq))
    return removed


def edit_form_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edit-form view answered from the stored roster, or not found."""
    return W.edit_form_views(read_roster(spark, tables_dir), _parsed(spark, tables_dir))


def search_request_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing and search request re-answered against the stored roster."""
    return W.search_request_totals(read_roster(spark, tables_dir), _parsed(spark, tables_dir))


def page_totals_as_of_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every list or search page of the log, the students it showed at that moment."""
    roster = read_roster(spark, tables_dir)
    last_id, _ = counter_values(read_counter(spark, tables_dir))
    parsed = _parsed(spark, tables_dir)
    return W.page_totals(roster, parsed, W.replay_requests(roster, parsed, last_id))
