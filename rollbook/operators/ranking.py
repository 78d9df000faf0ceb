"""Global ranks and salted joins: order-dependent work spread over many tasks.

A rank over a whole table (``row_number`` over a window without partitioning)
would pull every row into a single task. Instead the rows are cut into
equal-depth buckets of the order column, using boundaries from
``approxQuantile`` (a bounded number of values reaches the driver). Each bucket
is numbered on its own, and a small table of per-bucket counts, with an
exclusive running sum over buckets, supplies each bucket's offset. The
boundaries cut the order column monotonically, so every row of a lower bucket
sorts before every row of a higher one, and ranks come out exactly as a single
global sort would give them, whatever the file order or partitioning.

Joins on a key that can be very hot (one student may hold a large share of all
changes) salt that key: rows of hot keys are spread over several join tasks by
a hash of a column of their own, and the matching rows of the other side are
copied once per salt. The number of salts follows from the key's number of rows.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.session import materialize

# Rows one task numbers comfortably in one sorted run.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Upper bound on buckets, so the offsets table stays tiny and safe to broadcast.
MAX_BUCKETS = 20_000
# A key with this many rows is joined by several tasks.
DEFAULT_HOT_ROWS = 1_000_000
# Upper bound on hot keys, so their table is safe to broadcast.
MAX_HOT_KEYS = 10_000


def with_buckets(df: DataFrame, order_col: str, total: int,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``_bucket``: equal-depth, non-decreasing in ``order_col``.

    Boundaries come from ``approxQuantile`` (one value per bucket reaches the
    driver, at most MAX_BUCKETS of them) and are applied by a binary search in
    the JVM (``Bucketizer``).
    """
    buckets = max(1, min(MAX_BUCKETS, math.ceil(total / max(1, rows_per_bucket))))
    if buckets == 1:
        return df.withColumn("_bucket", F.lit(0.0))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(order_col, probs, 1.0 / (4 * buckets))))
    splits = [-math.inf] + cuts + [math.inf]
    return Bucketizer(splits=splits, inputCol="_order_d", outputCol="_bucket").transform(
        df.withColumn("_order_d", F.col(order_col).cast("double"))
    ).drop("_order_d")


def rank_by(
    df: DataFrame,
    order_col: str,
    rank_col: str = "rank",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    total: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1 for the smallest ``order_col`` value, then 2, 3, ...

    ``order_col`` must be non-null and unique. Materialize ``df`` first when it
    is expensive: it is read for the count (unless ``total`` is given), the
    boundaries and the ranks.
    """
    total = df.count() if total is None else total
    bucketed = with_buckets(df, order_col, total, rows_per_bucket)
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most MAX_BUCKETS rows: the unpartitioned window and the broadcast are bounded.
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy("_bucket").orderBy(order_col)
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(rank_col, (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_bucket", "_offset")
    )


def next_in_key(df: DataFrame, key: str, order_col: str, next_col: str,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``next_col``: the next larger ``order_col`` value of the same ``key`` (null for the last).

    ``lead`` over a window per key would put a very hot key in one task. Here
    the window is per (key, bucket of order_col); the last row of each such
    group takes the first value of the key's next non-empty bucket, from a
    table with one row per (key, bucket), which is small even for a hot key.
    """
    total = df.count()
    bucketed = with_buckets(df, order_col, total, rows_per_bucket)
    within = Window.partitionBy(key, "_bucket").orderBy(order_col)
    firsts = bucketed.groupBy(key, "_bucket").agg(F.min(order_col).alias("_first"))
    following = firsts.select(
        key, "_bucket", F.lead("_first").over(Window.partitionBy(key).orderBy("_bucket")).alias("_after")
    )
    return (
        bucketed.withColumn("_lead", F.lead(order_col).over(within))
        .join(following, [key, "_bucket"], "left")
        .withColumn(next_col, F.coalesce(F.col("_lead"), F.col("_after")))
        .drop("_bucket", "_lead", "_after")
    )


def running_total(df: DataFrame, key: str, order_col: str, value_col: str, total_col: str,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``total_col``: the sum of ``value_col`` over rows of the same ``key`` up to this one.

    Rows are ordered by ``order_col`` (ties broken by nothing, so give ties equal
    treatment or distinct values). Per (key, bucket) sums, with an exclusive
    running sum over buckets per key, supply each bucket's starting total, so a
    hot key is summed by many tasks.
    """
    total = df.count()
    bucketed = with_buckets(df, order_col, total, rows_per_bucket)
    sums = bucketed.groupBy(key, "_bucket").agg(F.sum(value_col).alias("_s"))
    offsets = sums.select(
        key, "_bucket",
        F.coalesce(
            F.sum("_s").over(Window.partitionBy(key).orderBy("_bucket")
                             .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    within = (Window.partitionBy(key, "_bucket").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        bucketed.join(offsets, [key, "_bucket"], "left")
        .withColumn(total_col, F.col("_start") + F.sum(value_col).over(within))
        .drop("_bucket", "_start")
    )


def hot_keys(df: DataFrame, key: str, hot_rows: int = DEFAULT_HOT_ROWS, rows: int | None = None) -> DataFrame | None:
    """Keys with so many rows that one task should not hold them, and how many tasks each needs.

    Returns ``key`` and ``_salts``, or None for a table of fewer than ``hot_rows`` rows.
    A key is hot from ``hot_rows`` rows on, in very large tables from a
    ``MAX_HOT_KEYS``-th of all rows on, so there are never more than ``MAX_HOT_KEYS``. ``rows`` is the size of ``df``
    where the caller knows it.
    """
    rows = df.count() if rows is None else rows
    if rows < hot_rows:
        return None
    per_task = max(1, hot_rows, rows // MAX_HOT_KEYS)
    counted = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return materialize(
        counted.where(F.col("_n") >= per_task).select(key, F.ceil(F.col("_n") / per_task).alias("_salts")), "hot-keys")


def salted_join(
    big: DataFrame, small: DataFrame, key: str, hot: DataFrame | None, salt_source: Column, how: str = "inner"
) -> DataFrame:
    """Join ``big`` to ``small`` on ``key``, spreading each of the ``hot_keys`` of ``big`` over its own number of tasks.

    Rows of ``small`` with a hot key are copied once per task. Rows of ``big`` without
    a key find nothing and are spread as well. ``salt_source`` is a deterministic
    column of ``big``, so a retried task puts every row under the same salt again.
    """
    if hot is None:
        return big.join(small, key, how)
    spread, salts = F.xxhash64(salt_source), F.coalesce(F.col("_salts"), F.lit(1))
    big_salted = big.join(F.broadcast(hot), key, "left").withColumn(
        "_salt", F.when(F.col(key).isNull(), spread).otherwise(F.pmod(spread, salts)))
    small_salted = small.join(F.broadcast(hot), key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), salts - 1)))
    return big_salted.drop("_salts").join(small_salted.drop("_salts"), [key, "_salt"], how).drop("_salt")
