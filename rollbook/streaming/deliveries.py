"""What a stream has handled, so that a copy delivered later is told from a late row.

A row at or below the highest order key of earlier batches is late. It is either new,
and gets its one outcome now, or a copy of a row that has one already. Only late rows
are looked up, and only among the rows whose keys lie in the same range, so a
batch costs the same however many came before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.session import materialize

#: Width of a range of order keys, which is also the most rows that one task writes.
RANGE = 1_000_000


class DeliveryLog:
    """Order keys of handled rows under ``<root>/range=<key div RANGE>/batch=<id>/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _stored(self, key_range: int) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/range={key_range}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def note(self, keys: DataFrame, batch_id: int) -> None:
        """Write the ``key`` of every row that ``batch_id`` handled. May be repeated if the batch is."""
        placed = keys.select("key", F.floor(F.col("key") / RANGE).alias("range"), F.lit(batch_id).alias("batch"))
        placed.repartition("range").write.partitionBy("range", "batch").mode("append").parquet(self.root)

    def repeated(self, late: DataFrame, batch_id: int) -> DataFrame | None:
        """Those of the ``late`` keys (``key``) that batches before ``batch_id`` handled; None if there are none.

        What a failed try of the same batch noted does not count.
        """
        # One value for each range that a late row lies in.
        ranges = [r[0] for r in late.select(F.floor(F.col("key") / RANGE)).distinct().collect()]
        paths = [f"{self.root}/range={r}" for r in ranges if self._stored(r)]
        if not paths:
            return None
        handled = self.spark.read.schema("key long, range long, batch long").option("basePath", self.root).parquet(*paths)
        found = materialize(late.distinct().join(handled.where(F.col("batch") < batch_id), "key", "left_semi"), "repeated")
        return None if found.isEmpty() else found
