"""Spreading small inputs over the cluster before CPU-heavy row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has cores.

    A large table already arrives in many splits and is returned unchanged (no
    shuffle). A small one (a single file of one row group is one task) is
    spread round-robin, so per-row matching against many terms uses every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
