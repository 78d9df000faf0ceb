"""Jobs over a small register, made up for the tests, with results worked out by hand."""

import collections

import pytest

from fixtures import LAST_ID, STUDENTS, changes, students
from rollbook import schema as S
from rollbook.operators import audit, search
from rollbook.operators import lookup as L
from rollbook.operators import web as W
from rollbook.operators.ranking import hot_keys, salted_join
from rollbook.plans import change_jobs as CJ


@pytest.fixture(scope="module")
def register(spark, tmp_path_factory):
    """The stored students, their counter and their change feed as a tables folder."""
    folder = str(tmp_path_factory.mktemp("register"))
    students(spark).write.parquet(f"{folder}/roster.parquet")
    spark.createDataFrame([(LAST_ID, 0)], S.COUNTER).write.parquet(f"{folder}/roster_counter.parquet")
    changes(spark).write.parquet(f"{folder}/change_log.parquet")
    return folder


def by_id(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: r[1:] for r in rows}


STORED = {r[0]: r[1:] for r in STUDENTS}


def test_insert_students(spark, register):
    new = {11: ("Eva", 9, None, "4A"), 12: ("Gil", 0, None, " "), 13: ("Ivo", None, "abc", "6B")}
    assert by_id(CJ.insert_students(spark, register)) == STORED | new


def test_update_students(spark, register):
    replaced = {1: ("Ana S.", 13, None, "8A"), 2: ("", None, "", ""), 4: ("JOÃO Melo", 16, None, "9B")}
    assert by_id(CJ.update_students(spark, register)) == STORED | replaced


def test_delete_students(spark, register):
    assert by_id(CJ.delete_students(spark, register)) == {k: v for k, v in STORED.items() if k != 3}


@pytest.mark.parametrize("seq, different", [
    (4, {11: ("Eva Luz", 10, None, "5A")}),
    (5, {}),
    (None, {1: ("Ana S.", 13, None, "8A"), 12: ("Gil", 0, None, " ")}),  # halfway: change 9
])
def test_roster_as_of_seq(spark, register, seq, different):
    assert by_id(CJ.roster_as_of_seq(spark, register, seq)) == STORED | different


def test_changed_students(spark, register):
    assert by_id(CJ.changed_students(spark, register)) == {
        1: ("changed",), 2: ("changed",), 3: ("removed",), 4: ("changed",), 12: ("added",), 13: ("added",)}


def test_lookups(spark):
    keys = spark.createDataFrame([(i, k) for i, k in enumerate([0, 1, 1, 6, 9, 10, 99, None])], S.LOOKUP_KEYS)
    assert by_id(L.lookup_ids(students(spark), keys)) == {1: STORED[1], 9: STORED[9]}
    assert by_id(L.missing_ids(students(spark), keys)) == {0: (1,), 6: (1,), 10: (1,), 99: (1,)}


def test_pages(spark):
    assert by_id(search.search_page(students(spark), "ana")) == {
        1: ("Ana Souza", "12", "7A", 3), 2: ("MARIANA Lima", "13", "7A", 3), 5: ("Ana Souza", "12", "7A", 3)}
    home = by_id(search.search_page(students(spark), None))
    assert set(home) == set(STORED) and home[9] == ("Leo\nPaz", "doze", "7B", 8) and home[8][1] == "-3"


def test_validate_roster_finds_every_rule(spark):
    rows = [(1, "a", 5, "x", "c"), (2, "a", None, None, "c"), (3, "a", None, "12.0", "c"), (0, "a", 5, None, "c"),
            (11, "a", 5, None, "c"), (4, "a", 5, None, "c"), (-1, "a", None, None, "c")]
    found = collections.Counter(tuple(r) for r in audit.validate_roster(students(spark, rows), LAST_ID).collect())
    assert found == collections.Counter([
        (1, "age_both"), (2, "age_none"), (3, "age_raw_integer"), (0, "id_not_positive"), (11, "id_above_counter"),
        (-1, "age_none"), (-1, "id_not_positive")])


@pytest.mark.parametrize("hot_rows", [2, 1_000])
def test_duplicate_students(spark, hot_rows):
    rows = [*STUDENTS, (20, "Leo\nPaz", None, "doze", "7B"), (21, "Leo\nPaz", None, "doze", "7B"), (22, "Leo\nPaz", None, None, "7B")]
    assert by_id(audit.duplicate_students(students(spark, rows), hot_rows)) == {
        1: (1, 2), 5: (1, 2), 9: (9, 3), 20: (9, 3), 21: (9, 3)}


@pytest.mark.parametrize("hot_rows", [2, 1_000])
def test_requests_for_very_popular_pages(spark, hot_rows):
    def get(path, busca=None):
        return None, "GET", path, {"busca": busca} if busca else None, None

    pages = [get("/editar/7")] * 20 + [get("/editar/6"), get("/editar/99999999999999999999")] + [get("/")] * 9 + [
        get("/", "ana")] * 9 + [get("/", "nobody")]
    parsed = W.parse_web_requests(spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], S.WEB_REQUESTS))
    views = by_id(W.edit_form_views(students(spark), parsed, hot_rows))
    assert views == {i: (7, True, "Bia_100%", "0", "1A") for i in range(20)} | {
        20: (6, False, None, None, None), 21: (None, False, None, None, None)}
    totals = by_id(W.search_request_totals(students(spark), parsed, hot_rows))
    assert totals == {i: (None, 8) for i in range(22, 31)} | {i: ("ana", 3) for i in range(31, 40)} | {40: ("nobody", 0)}


def test_a_hot_key_is_spread_by_its_number_of_rows(spark):
    big = spark.createDataFrame([(7 if i % 2 else i, i) for i in range(4_000)], "id long, at long")
    hot = hot_keys(big, "id", 100)
    assert [tuple(r) for r in hot.collect()] == [(7, 20)]  # every other of 4,000 rows
    joined = salted_join(big, big.select("id").distinct(), "id", hot, big["at"])
    assert joined.count() == 4_000
