import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixtures import CHANGES, FINAL, FINAL_LAST_ID, LAST_ID, STUDENTS, changes, students
from model import apply_changes
from rollbook.operators import changes as C
from rollbook.operators.ranking import rank_by
from rollbook.schema import OUTCOME_NAMES


def roster_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fixture_feed_outcomes_and_roster(spark):
    resolved = C.resolve_changes(students(spark), changes(spark), LAST_ID, 0)
    got = {r.seq: (r.outcome, r.id) for r in resolved.outcomes.collect()}
    assert got == {seq: (outcome, key) for seq, _, _, _, _, _, outcome, key in CHANGES}
    assert roster_rows(C.fold_changes(students(spark), resolved.applied)) == sorted(FINAL)
    counter = C.next_counter(resolved.classified, LAST_ID, 0).collect()[0]
    assert (counter.last_id, counter.last_seq) == (FINAL_LAST_ID, 18)


def test_repeated_deliveries_and_file_order_change_nothing(spark):
    shuffled = list(CHANGES) + list(CHANGES[:7])
    random.Random(3).shuffle(shuffled)
    feed = changes(spark, shuffled).repartition(5)
    resolved = C.resolve_changes(students(spark), feed, LAST_ID, 0)
    assert roster_rows(C.fold_changes(students(spark), resolved.applied)) == sorted(FINAL)
    assert resolved.outcomes.count() == len(CHANGES)


def test_stale_and_invalid_rows_are_quarantined(spark):
    rows = [
        (1, "insert", None, "Old", "9", "4A"),  # at or below last_seq
        (20, "Insert", None, "A", "9", "4A"),
        (21, " delete", 1, None, None, None),
        (22, "upsert", 1, "A", "9", "4A"),
        (23, None, 1, "A", "9", "4A"),
        (24, "", 1, "A", "9", "4A"),
        (25, "update", None, "A", "9", "4A"),
        (26, "delete", None, None, None, None),
        (27, "insert", 5, "A", "9", "4A"),
        (28, "insert", None, "Ok", "9", "4A"),
    ]
    classified = C.classify_changes(changes(spark, rows), 5)
    reasons = {r.seq: r.reason for r in C.quarantined(classified).collect()}
    assert reasons == {1: "stale", 20: "bad_op", 21: "bad_op", 22: "bad_op", 23: "bad_op", 24: "bad_op",
                       25: "missing_id", 26: "missing_id", 27: "id_on_insert"}


def test_rank_by_matches_a_global_sort_across_buckets(spark):
    values = random.Random(7).sample(range(-10**12, 10**12), 5000) + [2**62, -(2**62)]
    df = spark.createDataFrame([(v,) for v in values], "seq long").repartition(7)
    ranked = {r.seq: r.rank for r in rank_by(df, "seq", rows_per_bucket=300).collect()}
    assert ranked == {v: i + 1 for i, v in enumerate(sorted(values))}


def test_salted_joins_and_small_buckets_give_the_same_result(spark):
    # One made-up student (id 7) receives most of the changes.
    rng = random.Random(11)
    rows = []
    for seq in range(1, 600):
        op = rng.choice(["update"] * 6 + ["insert", "delete"])
        key = 7 if rng.random() < 0.5 else rng.randint(1, 16)
        rows.append((seq, op, None if op == "insert" else key, f"N{seq}", str(seq % 20), "C"))
    feed = changes(spark, rows)
    plain = C.resolve_changes(students(spark), feed, LAST_ID, 0)
    tuned = C.resolve_changes(students(spark), feed, LAST_ID, 0,
                              options=C.ApplyOptions(rows_per_bucket=17, hot_rows=20))
    assert sorted(plain.outcomes.collect()) == sorted(tuned.outcomes.collect())
    assert roster_rows(C.fold_changes(students(spark), plain.applied)) == \
        roster_rows(C.fold_changes(students(spark), tuned.applied))


def test_outcome_counts_has_every_outcome(spark):
    resolved = C.resolve_changes(students(spark), changes(spark), LAST_ID, 0)
    counts = {r.outcome: r.changes for r in C.outcome_counts(resolved.outcomes, OUTCOME_NAMES).collect()}
    assert list(counts) and set(counts) == set(OUTCOME_NAMES)
    assert counts["stale"] == 0 and counts["invalid"] == 0 and sum(counts.values()) == len(CHANGES)


def test_lifecycles_and_changed_students(spark):
    roster = students(spark)
    resolved = C.resolve_changes(roster, changes(spark), LAST_ID, 0)
    life = {r.id: (r.born_seq, r.died_seq, r.updated, r.rejected) for r in C.lifecycles(roster, resolved.applied).collect()}
    assert life[11] == (2, 5, 1, 0)
    assert life[1] == (None, None, 1, 1)
    assert life[3] == (None, 15, 0, 0)
    assert life[13] == (14, None, 0, 0)
    changed = {r.id: r.change for r in C.changed_students(roster, C.fold_changes(roster, resolved.applied)).collect()}
    assert changed == {1: "changed", 2: "changed", 3: "removed", 4: "changed", 12: "added", 13: "added"}


_op = st.sampled_from(["insert", "update", "delete", "delete", "update", "Update", None])
_text = st.sampled_from([None, "", " ", "x", "12", "1e1", "12.5", "abc"])
_change = st.tuples(_op, st.one_of(st.none(), st.integers(0, 16)), _text, _text, _text)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_change, min_size=0, max_size=40), st.integers(0, 3), st.integers(1, 6))
def test_matches_row_by_row_model(spark, feed, last_seq, parts):
    rows = [(seq + 1, op, key, name, age, cls) for seq, (op, key, name, age, cls) in enumerate(feed)]
    roster = {r[0]: r[1:] for r in STUDENTS}
    dicts = [dict(zip(["seq", "op", "id", "name", "age", "class_name"], r)) for r in rows]
    want_rows, want_out, want_last_id, want_last_seq = apply_changes(roster, dicts, LAST_ID, last_seq)
    df = changes(spark, rows) if rows else changes(spark).limit(0)
    resolved = C.resolve_changes(students(spark), df.repartition(parts), LAST_ID, last_seq,
                                 options=C.ApplyOptions(rows_per_bucket=5, hot_rows=3))
    got_out = {r.seq: (r.op, r.id, r.outcome) for r in resolved.outcomes.collect()}
    assert got_out == want_out
    got_rows = {r.id: (r.name, r.age, r.age_raw, r.class_name)
                for r in C.fold_changes(students(spark), resolved.applied).collect()}
    assert got_rows == want_rows
    counter = C.next_counter(resolved.classified, LAST_ID, last_seq).collect()[0]
    assert counter.last_id == want_last_id and counter.last_seq == want_last_seq


def test_require_and_check_fields(spark):
    feed = changes(spark)
    admitted = {r.seq: r.admitted for r in C.require_insert_fields(feed).collect()}
    assert admitted == {2: True, 3: False, 6: True, 14: True, 16: False}
    complete = {r.seq: r.complete for r in C.check_update_fields(feed).collect()}
    assert complete[10] is False and complete[12] is False and complete[11] is True
