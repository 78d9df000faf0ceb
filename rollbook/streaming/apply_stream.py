"""Streaming apply of the change feed and of the web request log.

Order inside a micro-batch comes from seq (or req_id). A row at or below the
highest one applied by an earlier batch is late: it is classified ``stale``,
not applied, and lands in the version's ``quarantine`` side table. Each version
also carries the batch's outcomes, running outcome counts and (optionally) the
current match count of every search term. A row that is delivered again by a later
batch keeps its one outcome and is not counted again (see :mod:`deliveries`).
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook import schema as S
from rollbook.operators import changes as C
from rollbook.operators import web as W
from rollbook.operators.search import count_matches
from rollbook.session import copies_discarded, materialize
from rollbook.sources.store import RosterStore, RosterVersion
from rollbook.streaming.deliveries import DeliveryLog


def _first_delivered(rows: DataFrame, order_col: str, repeated: DataFrame | None) -> DataFrame:
    """``rows`` without those that an earlier batch has handled."""
    return rows if repeated is None else rows.join(repeated.withColumnRenamed("key", order_col), order_col, "left_anti")


def _running_counts(store: RosterStore, version: RosterVersion, outcomes: DataFrame) -> DataFrame:
    batch = C.outcome_counts(outcomes, S.OUTCOME_NAMES)
    previous_path = version.table_path("outcome_counts")
    if not store._exists(previous_path):
        return batch
    previous = store.spark.read.schema("outcome string, changes long").parquet(previous_path)
    return (
        previous.unionByName(batch)
        .groupBy("outcome")
        .agg(F.sum("changes").cast("long").alias("changes"))
    )


def _page_totals(store: RosterStore, version: RosterVersion, requests: DataFrame, rows: DataFrame) -> DataFrame:
    """``term, requests, total`` per page asked for so far, with the students it shows among ``rows``.

    ``requests`` are the parsed requests of the batch that no earlier batch has counted.
    """
    counts = requests.where(F.col("action").isin("list", "search")).groupBy("term").agg(F.count(F.lit(1)).alias("requests"))
    previous = version.table_path("page_totals")
    if store._exists(previous):
        earlier = store.spark.read.schema(S.PAGE_TOTALS).parquet(previous).select("term", "requests")
        counts = earlier.unionByName(counts).groupBy("term").agg(F.sum("requests").alias("requests"))
    terms = materialize(counts.withColumn("term_id", F.xxhash64("term")), "page-requests")
    totals = count_matches(rows, terms).select("term_id", "total")
    return terms.join(totals, "term_id").select("term", "requests", "total")


def make_batch_handler(
    store: RosterStore,
    resolve: Callable[[DataFrame, DataFrame, RosterVersion], C.ResolvedChanges],
    order_col: str,
    terms: DataFrame | None = None,
    advance_seq: bool = True,
    side_tables: Callable[..., dict[str, DataFrame]] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function applying each micro-batch to ``store``.

    ``side_tables(batch, resolved, version, rows, repeated)`` may add tables of the batch
    to the saved version. It gets the outcomes and the rows after the batch as they were
    written, and the order keys (``key``) that earlier batches have handled, or None.
    """
    deliveries = DeliveryLog(store.spark, f"{store.root}/deliveries")

    def apply(batch: DataFrame, batch_id: int, version: RosterVersion) -> None:
        keys = batch.select(F.col(order_col).alias("key"))
        applied_up_to = version.last_seq if advance_seq else version.position
        repeated = None if applied_up_to is None else deliveries.repeated(keys.where(F.col("key") <= applied_up_to), batch_id)
        roster = store.read_rows(version)
        resolved = resolve(roster, batch, version)
        pending = store.begin()
        pending.write("quarantine", resolved.quarantine)
        applied = pending.write("outcomes", _first_delivered(resolved.applied, "seq", repeated))
        resolved = replace(resolved, applied=applied)
        pending.write("outcome_counts", _running_counts(store, version, applied))
        rows = pending.write_rows(C.fold_changes(roster, applied))
        for name, frame in (side_tables(batch, resolved, version, rows, repeated) if side_tables else {}).items():
            pending.write(name, frame)
        if terms is not None:
            pending.write("search_counts", count_matches(rows, terms))
        deliveries.note(_first_delivered(keys.distinct(), "key", repeated), batch_id)
        highest = keys.agg(F.max("key")).collect()[0][0]
        position = version.position if highest is None else max(highest, version.position or highest)
        if advance_seq:
            counter = C.next_counter(resolved.classified, version.last_id, version.last_seq)
        else:
            counter = C.next_counter(resolved.classified, version.last_id, None).select(
                "last_id", F.lit(version.last_seq).cast("long").alias("last_seq"))
        pending.commit(None, counter, batch_id, position)

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = store.latest()
        if version.batch_id is not None and version.batch_id >= batch_id:
            return  # a replayed batch, already saved
        with copies_discarded():
            apply(batch, batch_id, version)

    return handle


def seed_store(store: RosterStore, roster: DataFrame, counter: tuple[int, int], position: int | None = None) -> None:
    """Save the starting roster as the store's first version, once."""
    if store.latest() is None:
        store.save(roster, counter, batch_id=-1, position=position)


def run_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str,
    schema,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Consume everything now stored under ``source_dir``/``file_glob``, then stop.

    The glob may match single files or tables saved as folders of files. Files of
    one table overlap in their order, so by default all that is there makes one
    batch; ``max_files_per_trigger`` asks for smaller ones, whose overlapping rows
    are late. The checkpoint remembers which files were consumed, so a later run
    (after a stop, or once more files have arrived) continues where this one ended.
    """
    # The source lists a plain path as a folder, and a pattern as whatever it matches.
    pattern = file_glob if re.search(r"[*?\[{]", file_glob) else f"{file_glob[:-1]}[{file_glob[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(f"{source_dir}/{pattern}").writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def change_feed_handler(store: RosterStore, terms: DataFrame | None = None,
                        options: C.ApplyOptions = C.ApplyOptions()) -> Callable[[DataFrame, int], None]:
    def resolve(roster: DataFrame, batch: DataFrame, version: RosterVersion) -> C.ResolvedChanges:
        return C.resolve_changes(roster, batch, version.last_id, version.last_seq, options=options)

    return make_batch_handler(store, resolve, "seq", terms)


def web_log_handler(store: RosterStore, options: C.ApplyOptions = C.ApplyOptions(),
                    page_totals: bool = False) -> Callable[[DataFrame, int], None]:
    """Replay each micro-batch of requests; with ``page_totals`` also keep the count of every page asked for."""

    def resolve(roster: DataFrame, batch: DataFrame, version: RosterVersion) -> C.ResolvedChanges:
        parsed = W.parse_web_requests(batch)
        return W.replay_requests(roster, parsed, version.last_id, version.position, options=options)

    def per_request(batch: DataFrame, resolved: C.ResolvedChanges, version: RosterVersion,
                    rows: DataFrame, repeated: DataFrame | None) -> dict[str, DataFrame]:
        """One outcome per request, and all late requests, reads and copies included, as they came."""
        requests = _first_delivered(W.parse_web_requests(batch).distinct(), "req_id", repeated)
        outcomes = W.request_outcomes(requests, resolved)
        late = F.col("req_id") <= F.lit(version.position) if version.position is not None else F.lit(False)
        pages = {"page_totals": _page_totals(store, version, requests, rows)} if page_totals else {}
        return pages | {
            "request_outcomes": outcomes.withColumn("outcome", F.when(late, F.lit("stale")).otherwise(F.col("outcome"))),
            "late_requests": batch.where(late),
        }

    return make_batch_handler(store, resolve, "req_id", advance_seq=False, side_tables=per_request)
