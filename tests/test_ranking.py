import random

from rollbook.operators.ranking import next_in_key, running_total


def test_next_in_key_with_a_hot_key_and_tiny_buckets(spark):
    rng = random.Random(5)
    rows = [(7 if rng.random() < 0.4 else rng.randint(1, 30), order) for order in rng.sample(range(100000), 800)]
    df = spark.createDataFrame(rows, "key long, at long").repartition(5)
    got = {(r.key, r.at): r.nxt for r in next_in_key(df, "key", "at", "nxt", rows_per_bucket=23).collect()}
    want = {}
    for key in {k for k, _ in rows}:
        times = sorted(at for k, at in rows if k == key)
        for a, b in zip(times, times[1:] + [None]):
            want[(key, a)] = b
    assert got == want


def test_running_total_with_a_hot_key_and_tiny_buckets(spark):
    rng = random.Random(9)
    rows = [("hot" if rng.random() < 0.5 else f"k{rng.randint(1, 12)}", order, rng.choice([-1, 0, 1, 2]))
            for order in rng.sample(range(100000), 900)]
    df = spark.createDataFrame(rows, "key string, at long, delta long").repartition(4)
    got = {(r.key, r.at): r.total for r in running_total(df, "key", "at", "delta", "total", rows_per_bucket=31).collect()}
    want = {}
    for key in {k for k, _, _ in rows}:
        acc = 0
        for _, at, delta in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            acc += delta
            want[(key, at)] = acc
    assert got == want
