import os

from pyspark.sql import functions as F

from fixtures import CHANGES, FINAL, LAST_ID, changes, students, terms
from rollbook import schema as S
from rollbook.operators import changes as C
from rollbook.sources.store import RosterStore
from rollbook.streaming.apply_stream import change_feed_handler, run_stream, seed_store


def write_feed_files(folder, parts, start=0):
    """One Parquet file per part, as a producer appending to the feed would."""
    import datetime

    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = pa.schema([("seq", pa.int64()), ("op", pa.string()), ("id", pa.int64()), ("name", pa.string()),
                        ("age", pa.string()), ("class_name", pa.string()),
                        ("logged_at", pa.timestamp("us", tz="UTC"))])
    stamp = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    for i, rows in enumerate(parts, start):
        cols = list(zip(*[r[:6] for r in rows])) if rows else [[] for _ in range(6)]
        table = pa.table([list(c) for c in cols] + [[stamp] * len(rows)], schema=schema)
        pq.write_table(table, f"{folder}/part{i:03d}.parquet")


def test_stream_in_several_runs_equals_batch_apply(spark, scratch):
    source = f"{scratch}/feed"
    os.makedirs(source)
    store = RosterStore(spark, f"{scratch}/store")
    seed_store(store, students(spark), (LAST_ID, 0))
    handler = change_feed_handler(store, terms(spark, [None, "ana", "jo_o"]))
    # first run sees two files, the restart sees the rest
    write_feed_files(source, [CHANGES[:5], CHANGES[5:9]])
    run_stream(spark, source, "part*.parquet", S.CHANGES, handler, f"{scratch}/ckpt", max_files_per_trigger=1)
    assert store.latest().batch_id == 1
    write_feed_files(source, [CHANGES[9:14], CHANGES[14:]], start=2)
    run_stream(spark, source, "part*.parquet", S.CHANGES, handler, f"{scratch}/ckpt", max_files_per_trigger=1)
    latest = store.latest()
    assert sorted(store.read_rows().collect()) == sorted(FINAL)
    assert (latest.last_id, latest.last_seq) == (13, 18)
    counts = {r.outcome: r.changes for r in spark.read.parquet(latest.table_path("outcome_counts")).collect()}
    expected = {}
    for row in CHANGES:
        expected[row[6]] = expected.get(row[6], 0) + 1
    assert {k: v for k, v in counts.items() if v} == expected
    search = {r.term_id: r.total for r in spark.read.parquet(latest.table_path("search_counts")).collect()}
    assert search == {0: 9, 1: 2, 2: 1}


def test_replayed_batch_and_late_rows(spark, scratch):
    store = RosterStore(spark, f"{scratch}/store")
    seed_store(store, students(spark), (LAST_ID, 0))
    handler = change_feed_handler(store)
    handler(changes(spark, CHANGES[5:]), 0)
    after_first = store.latest()
    handler(changes(spark, CHANGES[5:]), 0)  # the same batch delivered again
    assert store.latest().number == after_first.number
    handler(changes(spark, CHANGES[:5]), 1)  # rows older than what was applied: late
    late = store.spark.read.parquet(store.latest().table_path("quarantine"))
    assert late.count() == 5 and late.where(F.col("reason") != "stale").count() == 0
    outcomes = spark.read.parquet(store.latest().table_path("outcomes"))
    assert {r.outcome for r in outcomes.collect()} == {"stale"}


def test_copies_delivered_by_later_batches(spark, scratch):
    store = RosterStore(spark, f"{scratch}/store")
    seed_store(store, students(spark), (LAST_ID, 0))
    handler = change_feed_handler(store)
    side = lambda name: spark.read.parquet(store.latest().table_path(name)).collect()
    handler(changes(spark, CHANGES[4:10]), 0)
    # Copies of handled changes, two changes that come late for the first time, and new ones.
    handler(changes(spark, CHANGES[6:9] + CHANGES[:2] + CHANGES[10:14]), 1)
    assert sorted(r.seq for r in side("outcomes")) == [1, 2, 11, 12, 13, 14]
    assert sorted((r.seq, r.reason) for r in side("quarantine")) == [(s, "stale") for s in (1, 2, 7, 8, 9)]
    # All of them again, together with the rest.
    handler(changes(spark, CHANGES), 2)
    assert sorted(r.seq for r in side("outcomes")) == [3, 4, 15, 16, 17, 18]
    schema = C.resolve_changes(students(spark), changes(spark), LAST_ID, 0).applied.schema
    every = store.read_table("outcomes", schema).collect()
    assert sorted(r.seq for r in every) == [r[0] for r in CHANGES]
    assert {r.seq for r in every if r.outcome == "stale"} == {1, 2, 3, 4}
    counts = {r.outcome: r.changes for r in side("outcome_counts")}
    assert sum(counts.values()) == len(CHANGES) and counts["stale"] == 4


def test_a_failed_try_of_a_batch_leaves_no_trace(spark, scratch, monkeypatch):
    import pytest

    from rollbook.session import shared_dir
    from rollbook.sources.store import PendingVersion

    store = RosterStore(spark, f"{scratch}/store")
    seed_store(store, students(spark), (LAST_ID, 0))
    handler = change_feed_handler(store)
    copies = lambda: set(os.listdir(f"{shared_dir(spark)}/rollbook".removeprefix("file:")))
    handler(changes(spark, CHANGES[4:8]), 0)
    before = copies()
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(PendingVersion, "commit", lambda *_: (_ for _ in ()).throw(OSError("the disk is full")))
        handler(changes(spark, CHANGES[:4] + CHANGES[8:]), 1)
    handler(changes(spark, CHANGES[:4] + CHANGES[8:]), 1)
    outcomes = spark.read.parquet(store.latest().table_path("outcomes")).collect()
    assert sorted(r.seq for r in outcomes) == [1, 2, 3, 4, *range(9, 19)]
    assert copies() == before


def test_requests_delivered_by_later_batches(spark, scratch):
    from rollbook.streaming.apply_stream import web_log_handler
    from test_web import REQUESTS, STAMP

    batch = lambda rows: spark.createDataFrame([(r[0], STAMP, *r[1:5]) for r in rows], S.WEB_REQUESTS)
    store = RosterStore(spark, f"{scratch}/store")
    seed_store(store, students(spark), (LAST_ID, 0))
    handler = web_log_handler(store, page_totals=True)
    side = lambda name: spark.read.parquet(store.latest().table_path(name)).collect()
    handler(batch(REQUESTS[4:8] + REQUESTS[4:5]), 0)
    assert sorted((r.req_id, r.outcome) for r in side("request_outcomes")) == [
        (5, "inserted"), (6, "skipped"), (7, "viewed"), (8, "updated")]
    # Late pages (2, 3) and a copy of a register (5) and of a view (7) beside new requests.
    handler(batch([*REQUESTS[1:3], REQUESTS[4], REQUESTS[6], *REQUESTS[17:19]]), 1)
    assert sorted((r.req_id, r.outcome) for r in side("request_outcomes")) == [
        (2, "stale"), (3, "stale"), (18, "deleted"), (19, "not_found")]
    assert sorted(r.req_id for r in side("late_requests")) == [2, 3, 5, 7]
    assert sorted(r.seq for r in side("outcomes")) == [18, 19]
    handler(batch([*REQUESTS[:3], REQUESTS[17]]), 2)
    assert [(r.req_id, r.outcome) for r in side("request_outcomes")] == [(1, "stale")]
    assert {r.term: (r.requests, r.total) for r in side("page_totals")} == {None: (2, 8), "ana": (1, 3)}


def test_only_ranges_with_late_rows_are_read(spark, scratch):
    from rollbook.streaming import deliveries

    log = deliveries.DeliveryLog(spark, f"{scratch}/deliveries")
    keys = lambda *values: spark.createDataFrame([(v,) for v in values], "key long")
    assert log.repeated(keys(1), 0) is None
    log.note(keys(-5, 1, 999_999, 1_000_000, 7_000_001), 0)
    log.note(keys(2), 1)
    assert log.repeated(keys(3, 5_000_000), 2) is None
    found = log.repeated(keys(-5, 2, 2, 999_999, 1_000_000, 8), 1)
    assert sorted(r.key for r in found.collect()) == [-5, 999_999, 1_000_000]
    # A broken file in a range without late rows is never opened.
    for name in os.listdir(f"{scratch}/deliveries/range=7/batch=0"):
        if name.endswith(".parquet"):
            with open(f"{scratch}/deliveries/range=7/batch=0/{name}", "wb") as file:
                file.write(b"broken")
    assert log.repeated(keys(2), 2).count() == 1


def test_runs_end_with_the_last_change(spark, scratch):
    from rollbook.plans.change_jobs import apply_in_runs

    store = RosterStore(spark, f"{scratch}/runs")
    version = apply_in_runs(spark, store, students(spark), changes(spark), LAST_ID, 0, rows_per_run=9)
    assert version.batch_id == 1 and sorted(store.read_rows(version).collect()) == sorted(FINAL)


def test_batches_equal_one_apply(spark, scratch):
    from rollbook.plans.change_jobs import apply_in_runs

    store = RosterStore(spark, f"{scratch}/runs")
    version = apply_in_runs(spark, store, students(spark), changes(spark), LAST_ID, 0, rows_per_run=4)
    assert sorted(store.read_rows(version).collect()) == sorted(FINAL)
    assert (version.last_id, version.last_seq) == (13, 18)
    assert version.batch_id == 4
    resolved = C.resolve_changes(students(spark), changes(spark), LAST_ID, 0)
    assert store.read_table("outcomes", resolved.applied.schema).count() == len(CHANGES)


def test_page_totals_stay_current(spark, scratch):
    from rollbook.streaming.apply_stream import web_log_handler
    from test_web import REQUESTS, STAMP

    batch = lambda rows: spark.createDataFrame([(r[0], STAMP, *r[1:5]) for r in rows], S.WEB_REQUESTS)
    store = RosterStore(spark, f"{scratch}/store")
    seed_store(store, students(spark), (LAST_ID, 0))
    handler = web_log_handler(store, page_totals=True)
    shown = lambda: {r.term: (r.requests, r.total) for r in spark.read.parquet(store.latest().table_path("page_totals")).collect()}
    handler(batch(REQUESTS[:4]), 0)
    assert shown() == {None: (3, 8), "ana": (1, 3)}
    # Made-up requests: a copy of an earlier search, a removal and a new search after the rest of the log.
    more = [REQUESTS[1], (22, "GET", "/remover/1", None, None), (23, "GET", "/", {"busca": "EVA"}, None)]
    handler(batch(REQUESTS[4:] + more), 1)
    handler(batch(REQUESTS[4:] + more), 1)  # delivered again after a stop
    assert shown() == {None: (3, 7), "ana": (1, 2), "EVA": (1, 1)}


def test_web_log_stream_with_a_late_request(spark, scratch):
    import datetime

    import pyarrow as pa
    import pyarrow.parquet as pq

    from rollbook.streaming.apply_stream import web_log_handler

    source = f"{scratch}/log"
    os.makedirs(source)
    stamp = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    mapping = pa.map_(pa.string(), pa.string())
    schema = pa.schema([("req_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")),
                        ("method", pa.string()), ("path", pa.string()), ("query", mapping), ("form", mapping)])
    # Made-up requests: a register and an edit, then a file holding a late removal (req_id 1)
    # and a removal in order.
    files = [
        [(2, "POST", "/", None, [("nome", "Eva"), ("idade", "9"), ("turma", "4A")]),
         (3, "POST", "/editar/1", None, [("nome", "Ana S."), ("idade", "13"), ("turma", "8A")])],
        [(1, "GET", "/remover/2", None, None),
         (4, "GET", "/remover/5", None, None)],
    ]
    for i, rows in enumerate(files):
        table = pa.table({
            "req_id": [r[0] for r in rows], "received_at": [stamp] * len(rows),
            "method": [r[1] for r in rows], "path": [r[2] for r in rows],
            "query": [r[3] for r in rows], "form": [r[4] for r in rows],
        }, schema=schema)
        pq.write_table(table, f"{source}/part{i:03d}.parquet")
    store = RosterStore(spark, f"{scratch}/store")
    seed_store(store, students(spark), (LAST_ID, 0))
    run_stream(spark, source, "part*.parquet", S.WEB_REQUESTS, web_log_handler(store), f"{scratch}/ckpt", max_files_per_trigger=1)
    latest = store.latest()
    rows = {r.id: (r.name, r.age) for r in store.read_rows().collect()}
    assert rows[11] == ("Eva", 9) and rows[1] == ("Ana S.", 13)
    assert 2 in rows and 5 not in rows
    assert latest.position == 4 and latest.last_id == 11
    late = spark.read.parquet(latest.table_path("quarantine")).collect()
    assert [(r.seq, r.reason) for r in late] == [(1, "stale")]
    outcomes = {r.req_id: r.outcome for r in spark.read.parquet(latest.table_path("request_outcomes")).collect()}
    assert outcomes == {1: "stale", 4: "deleted"}
