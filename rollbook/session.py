"""Session settings and the shared working folder."""

from __future__ import annotations

import contextlib
import contextvars
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE re-plans joins at run time (broadcasting a
# side only once its measured size is under the threshold) and splits skewed
# shuffle partitions; the rest keeps output byte-exact and timestamps in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


# Copies written inside the current ``copies_discarded`` block.
_copies: contextvars.ContextVar[list[DataFrame] | None] = contextvars.ContextVar("copies", default=None)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A SparkSession with the register's recommended settings."""
    builder = SparkSession.builder.master(master).config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    Only a local-mode session without either gets a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            configured = current.get()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="rollbook-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/rollbook/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    A lineage cut that survives the loss of any executor (unlike a cache or a
    local checkpoint) and, unlike an RDD checkpoint, stays columnar.
    """
    path = new_job_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    stored.materialized_at = path
    if _copies.get() is not None:
        _copies.get().append(stored)
    return stored


def discard(stored: DataFrame) -> None:
    """Delete the copy that ``materialize`` wrote, once nothing will read it again."""
    spark = stored.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(stored.materialized_at)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextlib.contextmanager
def copies_discarded() -> Iterator[None]:
    """Delete all copies that ``materialize`` writes inside this block when it ends.

    For jobs that save their result themselves, so that nothing reads the copies later.
    """
    copies: list[DataFrame] = []
    outer = _copies.set(copies)
    try:
        yield
    finally:
        _copies.reset(outer)
        for copy in copies:
            discard(copy)
