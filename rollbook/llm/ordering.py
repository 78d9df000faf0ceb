"""Exact positions and running totals over a total order, without a one-task window.

Rows carry an evenly spread ``place`` in [0, 1) that agrees with their order, so
cutting [0, 1) into equal slices gives equal slices of rows. Each slice is summed
by its own task and only one row per slice crosses slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 20_000


def shuffle_key(seed: int, *columns: Column) -> Column:
    """A pseudo-random non-negative long fixed by the seed and the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def place_of_key(key: Column) -> Column:
    """Where a ``shuffle_key`` lies in [0, 1)."""
    return F.shiftrightunsigned(key, 10).cast("double") / F.lit(float(2**53))


def with_running_total(
    df: DataFrame, total: str, value: Column, place: Column, order: list[str], rows: int, within: str | None = None
) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows before this one.

    ``order`` is the order of the rows, ``place`` its evenly spread position in
    [0, 1), ``rows`` about how many rows there are, and ``within`` an optional
    column (nulls form one group) inside which totals start at 0. ``df`` is read
    twice, so it should be a stored table.
    """
    slices = max(1, rows // ROWS_PER_SLICE)
    group = F.lit(0) if within is None else F.col(within)
    sliced = df.select("*", group.alias("_group"), F.floor(place * slices).alias("_slice"), value.alias("_value"))
    before = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy("_group", "_slice")
        .agg(F.sum("_value").alias("_sum"))
        .select(
            F.col("_group").alias("_offset_group"),
            F.col("_slice").alias("_offset_slice"),
            F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"),
        )
    )
    inside = Window.partitionBy("_group", "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(
            offsets,
            F.col("_group").eqNullSafe(F.col("_offset_group")) & (F.col("_slice") == F.col("_offset_slice")),
        )
        .select(*df.columns, (F.col("_offset") + F.col("_inside")).alias(total))
    )
