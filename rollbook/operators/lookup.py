"""Lookups of student ids in batches.

One id is a filter (pushed into the Parquet scan, where row groups sorted by id
are skipped). A batch of ids is a semi join. Requested ids repeat a lot (one
student is asked for far more often than the rest), so they are made distinct
by a partially aggregated group-by before the join: a hot id reaches the join
as one row per map task, not once per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_ids(roster: DataFrame, keys: DataFrame) -> DataFrame:
    """Roster rows whose id was asked for at least once (each row once)."""
    wanted = keys.where(F.col("id").isNotNull()).select("id").distinct()
    return roster.join(wanted, "id", "left_semi")


def missing_ids(roster: DataFrame, keys: DataFrame) -> DataFrame:
    """``id, requests`` for every distinct non-null asked-for id with no roster row."""
    asked = keys.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).cast("long").alias("requests"))
    return asked.join(roster.select("id"), "id", "left_anti")
