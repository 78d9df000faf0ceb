"""Jobs over the stored roster: reading, saving, searching, lookups and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook import schema as S
from rollbook.operators import audit, lookup, search
from rollbook.session import new_job_dir
from rollbook.sources.store import RosterStore
from rollbook.sources.tables import (
    counter_values,
    read_counter,
    read_lookup_keys,
    read_roster,
    read_search_terms,
    table_path,
)

# The term of the register's main-page example search.
DEFAULT_TERM = "ana"


def scan_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row, read with the declared schema.

    A file of other types and a roster without its counter, which is written last,
    are errors.
    """
    counter_values(read_counter(spark, tables_dir))
    return read_roster(spark, tables_dir)


def count_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of students."""
    return search.count_students(read_roster(spark, tables_dir))


def project_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every student as the listing shows it: id, name, age as text, class."""
    return search.listing(read_roster(spark, tables_dir))


def project_edit_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every student as the edit form shows it, without the id."""
    return search.edit_view(read_roster(spark, tables_dir))


def search_name(spark: SparkSession, tables_dir: str, term: str | None = DEFAULT_TERM) -> DataFrame:
    """Students whose name the search ``term`` finds."""
    return search.search_name(read_roster(spark, tables_dir), term)


def search_page(spark: SparkSession, tables_dir: str, term: str | None = DEFAULT_TERM) -> DataFrame:
    """The main page for ``term``: matching students as listed, with the page total."""
    return search.search_page(read_roster(spark, tables_dir), term)


def home_page_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unfiltered main page: every student as listed, with the total."""
    return search.search_page(read_roster(spark, tables_dir), None)


def search_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (term, student) pair found by the stored search terms."""
    return search.search_many(read_roster(spark, tables_dir), read_search_terms(spark, tables_dir))


def count_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many students each stored search term finds."""
    return search.count_matches(read_roster(spark, tables_dir), read_search_terms(spark, tables_dir))


def estimate_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled estimate of each search term's count, within 5% + 0.1% of the roster."""
    return search.estimate_match_counts(read_roster(spark, tables_dir), read_search_terms(spark, tables_dir))


def lookup_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows for the requested ids."""
    return lookup.lookup_ids(read_roster(spark, tables_dir), read_lookup_keys(spark, tables_dir))


def missing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested ids with no stored row, with how often each was asked for."""
    return lookup.missing_ids(read_roster(spark, tables_dir), read_lookup_keys(spark, tables_dir))


def validate_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (id, rule) the stored roster breaks."""
    last_id, _ = counter_values(read_counter(spark, tables_dir))
    return audit.validate_roster(read_roster(spark, tables_dir), last_id)


def duplicate_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students stored more than once (equal in every field but the id)."""
    return audit.duplicate_students(read_roster(spark, tables_dir))


def class_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students, unread ages and the typical age of each class."""
    return audit.class_summary(read_roster(spark, tables_dir))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath))


def create_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create an empty roster and its counter (0, -1) in ``tables_dir``, each unless it exists.

    An existing roster is left as it is, and one whose creation stopped before the
    counter gets it now. A counter is never made for a roster with students, whose
    last id it would have to know. The result is the roster read back.
    """
    roster_path, counter_path = table_path(tables_dir, "roster"), table_path(tables_dir, "roster_counter")
    if not _exists(spark, roster_path):
        spark.createDataFrame([], S.ROSTER).write.mode("errorifexists").parquet(roster_path)
    if not _exists(spark, counter_path):
        if not read_roster(spark, tables_dir).isEmpty():
            raise FileNotFoundError(f"{roster_path} holds students but {counter_path} is missing")
        spark.createDataFrame([(0, -1)], S.COUNTER).coalesce(1).write.mode("errorifexists").parquet(counter_path)
    return read_roster(spark, tables_dir)


def save_roster(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Save roster and counter as a new version of a store, and read the rows back."""
    store = RosterStore(spark, store_root or new_job_dir(spark, "save_roster"))
    version = store.save(read_roster(spark, tables_dir), read_counter(spark, tables_dir))
    return store.read_rows(version)
