"""Jobs whose results carry timestamps or samples, checked against brute force over the tables."""

import collections

import duckdb
import pytest

from rollbook.operators import search
from rollbook.plans import change_jobs as CJ
from rollbook.plans import roster_jobs as RJ
from rollbook.plans import web_jobs as WJ
from rollbook.plans import web_sql as WS
from rollbook.sources.tables import read_roster, read_search_terms


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_dedupe_keeps_one_copy_of_each_row(spark, folder):
    raw = spark.read.parquet(f"{folder}/change_log.parquet").collect()
    want = collections.Counter(set(tuple(r) for r in raw))
    assert rows(CJ.dedupe_change_log(spark, folder)) == want


def test_quarantine_by_brute_force(spark, folder):
    counter = spark.read.parquet(f"{folder}/roster_counter.parquet").collect()[0]
    want = collections.Counter()
    for r in set(tuple(x) for x in spark.read.parquet(f"{folder}/change_log.parquet").collect()):
        seq, op, key = r[0], r[1], r[2]
        if seq <= counter.last_seq:
            reason = "stale"
        elif op not in ("insert", "update", "delete"):
            reason = "bad_op"
        elif op in ("update", "delete") and key is None:
            reason = "missing_id"
        elif op == "insert" and key is not None:
            reason = "id_on_insert"
        else:
            continue
        want[r + (reason,)] += 1
    assert rows(CJ.quarantine_changes(spark, folder)) == want


def test_web_requests_to_changes(spark, folder):
    parsed = {r.req_id: r for r in WJ.parse_web_requests(spark, folder).collect()}
    stamps = {r.req_id: r.received_at for r in spark.read.parquet(f"{folder}/web_requests.parquet").collect()}
    ops = {"register": "insert", "edit": "update", "remove": "delete"}
    want = collections.Counter(
        (p.req_id, ops[p.action], None if p.action == "register" else p.id,
         None if p.action == "remove" else p.name, None if p.action == "remove" else p.age,
         None if p.action == "remove" else p.class_name, stamps[p.req_id])
        for p in parsed.values() if p.action in ops
    )
    assert rows(WJ.web_requests_to_changes(spark, folder)) == want


def test_estimates_stay_within_the_stated_error(spark, folder):
    roster = read_roster(spark, folder)
    terms = read_search_terms(spark, folder)
    n = roster.count()
    exact = {r.term_id: r.total for r in search.count_matches(roster, terms).collect()}
    # a loose allowance forces real sampling on this small roster
    est = {r.term_id: r.estimate for r in
           search.estimate_match_counts(roster, terms, rel_error=0.3, abs_share=0.05, z=4.0).collect()}
    assert set(est) == set(exact)
    for term_id, value in est.items():
        assert 0 <= value <= n
        assert abs(value - exact[term_id]) <= 0.3 * exact[term_id] + 0.05 * n
    full = {r.term_id: r.estimate for r in RJ.estimate_match_counts(spark, folder).collect()}
    assert full == {k: float(v) for k, v in exact.items()}


def test_page_totals_match_sql(spark, data_root):
    folder = f"{data_root}/sf0.001"
    con = duckdb.connect()
    for name in ["roster", "roster_counter", "web_requests"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = collections.Counter(tuple(r) for r in con.execute(WS.PAGE_TOTALS_AS_OF_REQUEST_SQL).fetchall())
    assert rows(WJ.page_totals_as_of_request(spark, folder)) == want


def test_page_totals_with_tiny_buckets(spark, data_root):
    from rollbook.operators import web as W
    from rollbook.sources.tables import counter_values, read_counter, read_web_requests

    folder = f"{data_root}/sf0.001"
    roster = read_roster(spark, folder)
    parsed = W.parse_web_requests(read_web_requests(spark, folder))
    resolved = W.replay_requests(roster, parsed, counter_values(read_counter(spark, folder))[0])
    small = rows(W.page_totals(roster, parsed, resolved, rows_per_bucket=37))
    assert small == rows(WJ.page_totals_as_of_request(spark, folder))
