"""A versioned roster store on any Hadoop-compatible file system.

Parquet files cannot be updated in place, and overwriting the folder a job is
reading destroys the input before the job finishes. So every save writes a new
version folder and never touches an older one:

    <root>/v=00000007/rows/       the students, sorted by id inside each file
    <root>/v=00000007/<extra>/    side tables of the same save (outcomes, ...)
    <root>/v=00000007/counter/    one row: last_id, last_seq, batch_id

The counter is written last and its ``_SUCCESS`` marker commits the version.
Readers take the highest committed version, so they see the old roster or the
new one, never a mix, and a save that fails part-way leaves the previous version
readable. A new version number is one above every folder present, committed or
not, so the remains of a failed save are never written into again. One writer
per store is assumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook import schema as S

COUNTER_ROW = T.StructType(
    [
        T.StructField("last_id", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("position", T.LongType()),
    ]
)

_PREFIX = "v="


@dataclass(frozen=True)
class RosterVersion:
    number: int
    path: str
    last_id: int
    last_seq: int
    batch_id: int | None
    position: int | None = None

    @property
    def rows_path(self) -> str:
        return f"{self.path}/rows"

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"


class RosterStore:
    """Versioned roster rows and counter under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system -------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), hpath

    def _exists(self, path: str) -> bool:
        fs, hpath = self._fs_path(path)
        return bool(fs.exists(hpath))

    def _version_numbers(self) -> list[int]:
        fs, hpath = self._fs_path(self.root)
        if not fs.exists(hpath):
            return []
        numbers = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                numbers.append(int(name[len(_PREFIX):]))
        return sorted(numbers)

    def version_path(self, number: int) -> str:
        return f"{self.root}/{_PREFIX}{number:08d}"

    def _committed(self, number: int) -> bool:
        return self._exists(f"{self.version_path(number)}/counter/_SUCCESS")

    # -- reading -----------------------------------------------------------
    def committed_versions(self) -> list[int]:
        return [n for n in self._version_numbers() if self._committed(n)]

    def latest(self) -> RosterVersion | None:
        """The highest committed version, or None for an empty store."""
        for number in reversed(self._version_numbers()):
            if self._committed(number):
                return self._load(number)
        return None

    def version(self, number: int) -> RosterVersion:
        """One committed version; an absent or unfinished one is an error."""
        if not self._committed(number):
            raise FileNotFoundError(f"no committed version {number} under {self.root}")
        return self._load(number)

    def _load(self, number: int) -> RosterVersion:
        path = self.version_path(number)
        row = self.spark.read.schema(COUNTER_ROW).parquet(f"{path}/counter").collect()[0]
        batch, position = row["batch_id"], row["position"]
        return RosterVersion(number, path, int(row["last_id"]), int(row["last_seq"]),
                             None if batch is None else int(batch),
                             None if position is None else int(position))

    def read_rows(self, version: RosterVersion | None = None) -> DataFrame:
        """Rows of ``version`` (default: latest) with the declared schema."""
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"no committed roster under {self.root}")
        return self.spark.read.schema(S.ROSTER).parquet(version.rows_path)

    def read_counter(self, version: RosterVersion | None = None) -> DataFrame:
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"no committed roster under {self.root}")
        return self.spark.read.schema(COUNTER_ROW).parquet(f"{version.path}/counter").select(
            "last_id", "last_seq")

    def read_table(self, name: str, schema: T.StructType, committed_only: bool = True) -> DataFrame:
        """Union of side table ``name`` over all committed versions that have it."""
        paths = [f"{self.version_path(n)}/{name}" for n in self.committed_versions()]
        paths = [p for p in paths if self._exists(p)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -- writing -----------------------------------------------------------
    def next_path(self) -> str:
        numbers = self._version_numbers()
        return self.version_path((numbers[-1] + 1) if numbers else 1)

    def begin(self) -> "PendingVersion":
        """Start a new version; nothing is visible to readers until it commits."""
        return PendingVersion(self, self.next_path())

    def save(
        self,
        rows: DataFrame,
        counter: DataFrame | tuple[int, int],
        batch_id: int | None = None,
        extra: dict[str, DataFrame] | None = None,
        position: int | None = None,
    ) -> RosterVersion:
        """Write ``extra`` tables and ``rows`` as a new version, then commit the counter."""
        pending = self.begin()
        for name, frame in (extra or {}).items():
            pending.write(name, frame)
        return pending.commit(rows, counter, batch_id, position)

    def create_if_absent(self) -> RosterVersion:
        """Create an empty roster (last_id 0, last_seq -1) unless a version exists."""
        current = self.latest()
        if current is not None:
            return current
        empty = self.spark.createDataFrame([], S.ROSTER)
        return self.save(empty, (0, -1))


class PendingVersion:
    """A version being written: side tables first, then rows, then the counter."""

    def __init__(self, store: RosterStore, path: str):
        self.store = store
        self.path = path

    def write(self, name: str, frame: DataFrame) -> DataFrame:
        """Write side table ``name`` and return it read back (a lineage cut)."""
        target = f"{self.path}/{name}"
        frame.write.mode("errorifexists").parquet(target)
        return self.store.spark.read.schema(frame.schema).parquet(target)

    def write_rows(self, rows: DataFrame) -> DataFrame:
        """Write the students and return them read back, for side tables that are computed from them."""
        return self.write("rows", rows.select(*S.ROSTER_COLUMNS).sortWithinPartitions("id"))

    def commit(self, rows: DataFrame | None, counter: DataFrame | tuple[int, int],
               batch_id: int | None = None, position: int | None = None) -> RosterVersion:
        """Write the rows (None: ``write_rows`` has), then the counter row that commits the version.

        ``batch_id`` and ``position`` (the highest order key a stream has
        applied) are saved with the counter for streaming jobs.
        """
        spark = self.store.spark
        if rows is not None:
            self.write_rows(rows)
        if isinstance(counter, tuple):
            counter = spark.createDataFrame([counter], S.COUNTER)
        (counter.select(F.col("last_id").cast("long"), F.col("last_seq").cast("long"),
                        F.lit(batch_id).cast("long").alias("batch_id"),
                        F.lit(position).cast("long").alias("position"))
                .coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/counter"))
        number = int(self.path.rsplit(_PREFIX, 1)[1])
        return self.store._load(number)
