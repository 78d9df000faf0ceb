import time

import pytest
from pyspark.sql import functions as F

from fixtures import AGES, SEARCHES, STUDENTS, students
from model import coerce_age, search_matches
from rollbook.functions.age import age_shown, with_coerced_age
from rollbook.functions.text import name_matches
from rollbook.operators import search


def test_coerce_age_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in AGES] + [(None,)], "t string")
    got = {r.t: (r.age, r.raw) for r in with_coerced_age(df, "t", "age", "raw").collect()}
    for text, expected in AGES:
        assert got[text] == (expected, None if expected is not None else text), text
    assert got[None] == (None, None)


def test_coerce_age_agrees_with_exact_model(spark):
    texts = ["0.1e1", "-0.0", "00000000000000000000000000012", "1e999999999999", "0e99999999999", "1.", ".5e1",
             "+.5e1", "5e-0", "1E+18", "9.223372036854775807e18", "-1e18", "12e", "e5", "1e+", "++1", "1_000",
             "1" * 3_000, "1" + "0" * 17, "1" + "0" * 3_000 + "1", "0" * 3_000 + "12", " " * 3_000 + "1\t\x0b", "\u00a01", "1\n",
             "1." + "0" * 3_000, "1" + "0" * 30 + "e-30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in with_coerced_age(df, "t", "age", "raw").collect():
        assert (r.age, r.raw) == coerce_age(r.t), r.t


def test_long_age_texts_take_linear_time(spark):
    # Made-up texts of a million characters, each of which makes a pattern that tries again crawl.
    n = 1_000_000
    texts = ["1" * n + "x", "1" + "0" * n + "1", "0" * n + "7", "7." + "0" * n, " " * n + "8" + " " * n, "1" + " " * n + "1",
             "1." + "1" * n + "e", "1e" + "0" * n + "1", "1e" + "1" * n, "." * n, "e1" * (n // 2), "-" * n, "9" * n]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    started = time.monotonic()
    typed = {r.i: (r.age, r.raw) for r in with_coerced_age(df, "t", "age", "raw").select("i", "age", F.length("raw").alias("raw")).collect()}
    assert time.monotonic() - started < 30
    whole = {2: 7, 3: 7, 4: 8, 7: 10}
    assert typed == {i: (whole[i], None) if i in whole else (None, len(t)) for i, t in enumerate(texts)}


def test_age_shown(spark):
    df = spark.createDataFrame([(-3, None), (0, None), (None, "doze"), (None, None)], "age long, age_raw string")
    assert [r[0] for r in df.select(age_shown()).collect()] == ["-3", "0", "doze", None]


@pytest.mark.parametrize("term,ids", SEARCHES)
def test_search_rules(spark, term, ids):
    got = sorted(r.id for r in search.search_name(students(spark), term).collect())
    assert got == ids
    assert sorted(i for i, name, *_ in STUDENTS if search_matches(name, term)) == ids


def test_search_with_column_terms_matches_literal_terms(spark):
    df = students(spark).crossJoin(spark.createDataFrame([(t,) for t, _ in SEARCHES], "term string"))
    got = {(r.term, r.id) for r in df.where(name_matches("name", F.col("term"))).collect()}
    want = {(t, i) for t, ids in SEARCHES for i in ids}
    assert got == want


def test_search_handles_long_names_and_multibyte(spark):
    # made-up names: a very long repeated name, an emoji, decomposed accents
    rows = [(1, "Gabriela " * 300, 1, None, "x"), (2, "x🙂y", 1, None, "x"), (3, "José", 1, None, "x")]
    df = students(spark, rows)
    assert [r.id for r in search.search_name(df, "a%z").collect()] == []
    assert [r.id for r in search.search_name(df, "b_i%l_").collect()] == [1]
    assert [r.id for r in search.search_name(df, "x_y").collect()] == [2]
    assert [r.id for r in search.search_name(df, "josé").collect()] == []


def test_long_term_lists_use_broadcast_slices_with_same_result(spark, monkeypatch):
    values = [t for t, _ in SEARCHES]
    roster = students(spark)
    term_rows = spark.createDataFrame(list(enumerate(values)), "term_id long, term string")
    literal = sorted(search.search_many(roster, term_rows).collect())
    counts = sorted(search.count_matches(roster, term_rows).collect())
    monkeypatch.setattr(search, "MAX_LITERAL_TERMS", 3)
    sliced = sorted(search.search_many(roster, term_rows, max_broadcast_terms=4).collect())
    assert sliced == literal
    assert sorted(search.count_matches(roster, term_rows, max_broadcast_terms=4).collect()) == counts
    assert sorted((r.term_id, r.id) for r in literal) == sorted(
        (i, sid) for i, (_, ids) in enumerate(SEARCHES) for sid in ids)


def test_long_term_lists_find_names_by_their_rarest_piece(spark, monkeypatch):
    import random

    # Made-up names and terms over few letters, so that pieces are shared; half of them hold "aab".
    draw = random.Random(5)
    word = lambda letters, low, high: "".join(draw.choice(letters) for _ in range(draw.randint(low, high)))
    names = [word("aAbBé🙂 %_\\", 0, 12) + ("aab" if i % 2 else "") for i in range(300)] + [""]
    values = [None, "", "%", "_", "a%", "zzz", "a_b", "aab", "AAB", "🙂é", "b%aab%a"] + [word("aAbé🙂%_\\", 1, 7) for _ in range(200)]
    roster = students(spark, [(i, n, 1, None, "x") for i, n in enumerate(names)])
    terms = spark.createDataFrame(list(enumerate(values)), "term_id long, term string")
    monkeypatch.setattr(search, "MAX_LITERAL_TERMS", 3)
    pairs = search.search_many(roster, terms, max_broadcast_terms=20)
    expected = sorted((t, i) for t, term in enumerate(values) for i, name in enumerate(names) if search_matches(name, term))
    assert sorted(map(tuple, pairs.collect())) == expected
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "[_piece" in plan and "CartesianProduct" not in plan
    assert search.search_many(roster.limit(0), terms).count() == 0
    long = students(spark, [(1, "ab" * 100_000, 1, None, "x")])
    assert {values[r.term_id] for r in search.search_many(long, terms.where("term_id < 11")).collect()} == {None, "", "%", "_", "a%"}
