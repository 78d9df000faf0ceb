"""Bounded samples of labelled documents to train small models on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, flag: str, per_class: int, value: Column) -> tuple[list, np.ndarray]:
    """``value`` and ``flag`` of up to ``per_class`` documents of each class.

    The documents with the smallest hashes of their ids are taken, so the sample is
    random but the same in every run. Only the sample comes to the driver.
    """
    chosen = None
    for kind in (0, 1):
        part = labels.where(F.col(flag) == kind).select(F.col("doc_id").alias("_id"), F.lit(kind).alias("_flag"))
        part = part.orderBy(F.xxhash64("_id"), "_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    # At most 2 * per_class ids, so they are small enough to send to every task.
    rows = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("_id", "_flag", value.alias("_value")).collect()
    rows.sort(key=lambda r: (r["_id"], r["_flag"], str(r["_value"])))
    return [r["_value"] for r in rows], np.array([r["_flag"] for r in rows], np.float64)
