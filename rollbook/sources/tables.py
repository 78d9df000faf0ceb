"""Readers for the register's Parquet tables.

Every reader checks the file's own schema against the declared one and then reads
with the declared schema, so a column of another name or type is an error rather
than a silent cast, and Catalyst still prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rollbook import schema as S


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def _shape(struct: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in struct.fields]


# Paths whose stored schema was already checked, keyed by path and modification time.
_checked: set[tuple[str, int, str]] = set()


def _modified(spark: SparkSession, path: str) -> int:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return int(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath).getModificationTime())


def read_table(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``declared``, failing on any schema difference.

    The schemas of all its files are read, which costs a small Spark job, so a path
    is checked once per modification time.
    """
    key = (path, _modified(spark, path), declared.simpleString())
    if key not in _checked:
        found = spark.read.option("mergeSchema", True).parquet(path).schema
        if _shape(found) != _shape(declared):
            raise SchemaMismatch(f"{path}: expected {_shape(declared)}, found {_shape(found)}")
        _checked.add(key)
    return spark.read.schema(declared).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "roster"), S.ROSTER)


def read_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "roster_counter"), S.COUNTER)


def read_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "change_log"), S.CHANGES)


def read_web_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "web_requests"), S.WEB_REQUESTS)


def read_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "search_terms"), S.SEARCH_TERMS)


def read_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "lookup_keys"), S.LOOKUP_KEYS)


def counter_values(counter: DataFrame) -> tuple[int, int]:
    """``(last_id, last_seq)`` of a one-row counter; the only values brought to the driver."""
    rows = counter.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"a counter has exactly one row, found {len(rows)}")
    return int(rows[0]["last_id"]), int(rows[0]["last_seq"])
