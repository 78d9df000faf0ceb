import os

from fixtures import students
from rollbook import schema as S
from rollbook.plans import roster_jobs
from rollbook.sources.store import RosterStore
from rollbook.sources.tables import SchemaMismatch, read_table


def test_save_and_read_back_exactly(spark, scratch):
    store = RosterStore(spark, f"{scratch}/store")
    assert store.latest() is None
    version = store.save(students(spark), (10, 3))
    assert (version.number, version.last_id, version.last_seq) == (1, 10, 3)
    assert sorted(store.read_rows().collect()) == sorted(students(spark).collect())
    assert [tuple(r) for r in store.read_counter().collect()] == [(10, 3)]


def test_uncommitted_version_is_ignored_and_never_reused(spark, scratch):
    store = RosterStore(spark, f"{scratch}/store")
    store.save(students(spark), (10, 3))
    pending = store.begin()
    pending.write("outcomes", spark.createDataFrame([(1,)], "seq long"))
    # the save stops here: no rows and no counter for version 2
    assert store.latest().number == 1
    assert store.read_rows().count() == len(students(spark).collect())
    third = store.save(students(spark).limit(2), (11, 4))
    assert third.number == 3 and store.latest().number == 3
    assert store.read_rows().count() == 2


def test_create_if_absent_twice_loses_nothing(spark, scratch):
    store = RosterStore(spark, f"{scratch}/store")
    created = store.create_if_absent()
    assert (created.last_id, created.last_seq) == (0, -1)
    assert store.read_rows().count() == 0
    store.save(students(spark), (10, 3))
    again = store.create_if_absent()
    assert again.number == 2 and store.read_rows().count() == 8


def test_create_roster_in_an_empty_folder_and_keep_existing(spark, scratch):
    tables = f"{scratch}/tables"
    os.makedirs(tables)
    assert roster_jobs.create_roster(spark, tables).count() == 0
    students(spark).write.mode("append").parquet(f"{tables}/roster.parquet")
    assert roster_jobs.create_roster(spark, tables).count() == 8
    counter = spark.read.parquet(f"{tables}/roster_counter.parquet").collect()
    assert [tuple(r) for r in counter] == [(0, -1)]


def test_read_table_refuses_other_types(spark, scratch):
    path = f"{scratch}/bad"
    spark.createDataFrame([(1, "a", "12", None, "x")], "id long, name string, age string, age_raw string, "
                          "class_name string").write.parquet(path)
    try:
        read_table(spark, path, S.ROSTER)
    except SchemaMismatch:
        return
    raise AssertionError("a roster with a text age must be refused")
