"""Feeds and rosters as Spark stores them: folders of several files, resumed jobs, missing parts."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from fixtures import CHANGES, FINAL, LAST_ID, changes, students
from rollbook.functions.age import with_coerced_age
from rollbook.operators import search
from rollbook.operators.audit import class_summary
from rollbook.plans import change_jobs as CJ
from rollbook.plans import roster_jobs as RJ
from rollbook.plans import stream_jobs as SJ
from rollbook.plans import web_jobs as WJ
from rollbook.sources.store import RosterStore
from rollbook.sources.tables import SchemaMismatch


@pytest.fixture()
def folder_tables(spark, data_root, scratch):
    """The small tables, with the feed and the request log as folders of files that overlap in order."""
    for name in os.listdir(f"{data_root}/sf0.001"):
        if name in ("change_log.parquet", "web_requests.parquet"):
            spark.read.parquet(f"{data_root}/sf0.001/{name}").repartition(3).write.parquet(f"{scratch}/{name}")
        elif name.split(".")[0] in ("roster", "roster_counter", "search_terms"):
            os.symlink(f"{data_root}/sf0.001/{name}", f"{scratch}/{name}")
    return scratch


@pytest.mark.parametrize("stream, batch", [
    (SJ.stream_change_log, CJ.apply_change_log),
    (SJ.stream_outcome_counts, CJ.outcome_counts),
    (SJ.stream_web_requests, WJ.replay_web_requests),
    (SJ.stream_search_counts, None),
])
def test_streams_read_tables_saved_as_folders(spark, folder_tables, stream, batch):
    got = stream(spark, folder_tables)
    if batch is None:
        want = search.count_matches(CJ.apply_change_log(spark, folder_tables),
                                    spark.read.parquet(f"{folder_tables}/search_terms.parquet"))
    else:
        want = batch(spark, folder_tables)
    assert got.count() and sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))


@pytest.mark.parametrize("first, then", [(8, 8), (4, 7), (7, 3), (5, None)])
def test_backfill_resumes_with_another_run_size_and_a_longer_feed(spark, scratch, first, then):
    store = RosterStore(spark, f"{scratch}/runs")
    CJ.apply_in_runs(spark, store, students(spark), changes(spark, CHANGES[:10]), LAST_ID, 0, first)
    version = CJ.apply_in_runs(spark, store, students(spark), changes(spark), LAST_ID, 0, then)
    assert sorted(store.read_rows(version).collect()) == sorted(FINAL)
    assert (version.last_id, version.last_seq) == (13, 18)


def test_terms_of_very_many_parts(spark, monkeypatch):
    names = spark.createDataFrame([(1, "ab" * 200), (2, "ab" * 150), (3, "a.b")], "id long, name string")
    many = "%".join(["b"] * 200)
    assert [r.id for r in search.search_name(names, many).collect()] == [1]
    terms = spark.createDataFrame([(1, many), (2, "A.B"), (3, "a_b"), (4, "%"), (5, None), (6, "b%a%zz")], "term_id long, term string")
    short = sorted(map(tuple, search.count_matches(names, terms).select("term_id", "total").collect()))
    assert short == [(1, 1), (2, 1), (3, 1 + 0), (4, 3), (5, 3), (6, 0)]
    monkeypatch.setattr(search, "MAX_LITERAL_TERMS", 2)
    assert sorted(map(tuple, search.count_matches(names, terms).select("term_id", "total").collect())) == short


@pytest.mark.parametrize("end", ["\u0085", "\u2028", "\u2029"])
def test_an_age_before_a_line_separator_stays_text(spark, end):
    row = with_coerced_age(spark.createDataFrame([("12" + end,)], "age string")).first()
    assert (row.age, row.age_raw) == (None, "12" + end)


def test_roster_creation_that_stopped_before_the_counter(spark, scratch):
    assert RJ.create_roster(spark, scratch).count() == 0
    os.rename(f"{scratch}/roster_counter.parquet", f"{scratch}/elsewhere")
    with pytest.raises(Exception, match="roster_counter"):
        RJ.scan_roster(spark, scratch)
    RJ.create_roster(spark, scratch)
    assert RJ.scan_roster(spark, scratch).count() == 0


def test_a_second_file_of_other_types_is_an_error(spark, scratch):
    students(spark).write.parquet(f"{scratch}/roster.parquet")
    spark.createDataFrame([(1, 0)], "last_id long, last_seq long").write.parquet(f"{scratch}/roster_counter.parquet")
    students(spark).withColumn("id", F.col("id").cast("int")).write.mode("append").parquet(f"{scratch}/roster.parquet")
    with pytest.raises(Exception) as error:
        RJ.scan_roster(spark, scratch).count()
    assert isinstance(error.value, SchemaMismatch) or "merge" in str(error.value).lower()


def test_class_summary_by_hand(spark):
    got = {r.class_name: (r.students, r.age_unread, r.median_age) for r in class_summary(students(spark)).collect()}
    assert got == {"7A": (3, 0, 12), "7B": (2, 1, 12), "8A": (1, 0, 14), "1A": (1, 0, 0), "8B": (1, 0, -3)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_summaries_and_versions_agree_with_the_feed(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    history = CJ.student_history(spark, tables).cache()
    live = history.where("to_seq is null").select("id", "name", "age", "age_raw", "class_name")
    assert sorted(map(str, live.collect())) == sorted(map(str, CJ.apply_change_log(spark, tables).collect()))
    counts = {r.outcome: r.changes for r in CJ.outcome_counts(spark, tables).collect()}
    days = CJ.enrolment_by_day(spark, tables).orderBy("day").collect()
    assert (sum(d.added for d in days), sum(d.removed for d in days)) == (counts["inserted"], counts["deleted"])
    assert days[-1].students == live.count()
    assert CJ.quarantine_summary(spark, tables).agg(F.sum("changes")).first()[0] == CJ.quarantine_changes(spark, tables).count()
    con = duckdb.connect()
    for name in ("roster", "roster_counter", "change_log"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    last, highest = con.execute("SELECT last_seq, greatest(last_seq, (SELECT max(seq) FROM change_log)) FROM roster_counter").fetchone()
    middle = CJ.roster_as_of_seq(spark, tables, (last + highest) // 2)
    want = {tuple(r) for r in CJ.C.changed_students(middle, live).collect()}
    assert {tuple(r) for r in CJ.roster_versions_diff(spark, tables).collect()} == want


def test_deleted_students_come_back_as_they_were(spark, data_root):
    applied = CJ.C.resolve_changes(students(spark), changes(spark), LAST_ID, 0).materialized().applied
    after = lambda *bounds: set(CJ.C.fold_changes(students(spark), CJ.C.without_deletes(applied, *bounds)).collect())
    eva, joao = (11, "Eva Luz", 10, None, "5A"), (3, "João Reis", 12, None, "7B")
    assert after() == {*FINAL, eva, joao}
    assert after(6, 15) == {*FINAL, joao} and after(None, 5) == {*FINAL, eva} and after(6, 14) == set(FINAL)
    tables = f"{data_root}/odd"
    restored = CJ.restore_removed_students(spark, tables)
    assert restored.count() == restored.select("id").distinct().count() == CJ.student_lifecycles(spark, tables).count()
