"""Published tables as numbered versions under one root folder.

A write goes to a fresh folder; Spark marks it with ``_SUCCESS`` only when the
whole job committed. Readers take the newest marked version, so a failed or
stopped write never hides the previous table. Writes with an explicit version
number are idempotent: once that version is complete, writing it again is a
no-op, which lets streaming micro-batches and restarted jobs replay safely.
Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barsmith.schemas import MARKET_BARS

SUCCESS = "_SUCCESS"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def run_number(as_of: datetime) -> int:
    """Version number of a run at ``as_of``: the instant as yyyymmddHHMMSS, so numbers sort by time."""
    return int(as_of.strftime("%Y%m%d%H%M%S"))


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[tuple[int, str]]:
        """Complete versions of a table as (number, path), oldest first."""
        base = self._Path(self._table_dir(name))
        if not self._fs.exists(base):
            return []
        found = []
        for status in self._fs.listStatus(base):
            if not status.isDirectory():
                continue
            folder = status.getPath().getName()
            number = folder.split("-", 1)[0]
            if not number.isdigit():
                continue
            if self._fs.exists(self._Path(status.getPath(), SUCCESS)):
                found.append((int(number), status.getPath().toString()))
        return sorted(found)

    def next_version(self, name: str) -> int:
        """One above every numbered folder, complete or not, so no folder is reused."""
        base = self._Path(self._table_dir(name))
        if not self._fs.exists(base):
            return 0
        numbers = [
            int(s.getPath().getName().split("-", 1)[0])
            for s in self._fs.listStatus(base)
            if s.getPath().getName().split("-", 1)[0].isdigit()
        ]
        return max(numbers) + 1 if numbers else 0

    def versions(self, name: str) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        return [number for number, _ in self._versions(name)]

    def latest_version(self, name: str) -> int | None:
        versions = self._versions(name)
        return versions[-1][0] if versions else None

    def latest_path(self, name: str) -> str | None:
        versions = self._versions(name)
        return versions[-1][1] if versions else None

    def version_path(self, name: str, version: int) -> str | None:
        for number, path in self._versions(name):
            if number == version:
                return path
        return None

    def has_version(self, name: str, version: int) -> bool:
        return any(number == version for number, _ in self._versions(name))

    def read(self, name: str, schema=None) -> DataFrame | None:
        path = self.latest_path(name)
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def read_before(self, name: str, version: int, schema=None) -> DataFrame | None:
        """The newest complete version numbered below ``version``."""
        earlier = [path for number, path in self._versions(name) if number < version]
        if not earlier:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(earlier[-1])

    def read_version(self, name: str, version: int) -> DataFrame | None:
        for number, path in self._versions(name):
            if number == version:
                return self.spark.read.parquet(path)
        return None

    def _write(self, df: DataFrame, name: str, version: int | None,
               partition_by: list[str] | None) -> tuple[int, str]:
        if version is None:
            version = self.next_version(name)
        else:
            existing = self.version_path(name, version)
            if existing is not None:
                return version, existing
        path = f"{self._table_dir(name)}/{version:012d}-{uuid.uuid4().hex[:8]}"
        if partition_by:
            self._write_parts(df, path, partition_by)
        else:
            df.write.mode("errorifexists").parquet(path)
        return version, path

    def _write_parts(self, df: DataFrame, path: str, partition_by: list[str]) -> None:
        """Write a table in a few parts, all open at once in each task, which else would sort its rows by part in memory first."""
        conf = self.spark.conf
        before = conf.get(OPEN_FILES, None)
        conf.set(OPEN_FILES, "4")
        try:
            df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        finally:
            conf.unset(OPEN_FILES) if before is None else conf.set(OPEN_FILES, before)

    def write(self, df: DataFrame, name: str, version: int | None = None,
              partition_by: list[str] | None = None) -> int:
        """Write ``df`` as a new version and return its number.

        With ``version`` given and already complete, nothing is written.
        """
        return self._write(df, name, version, partition_by)[0]

    def publish(self, df: DataFrame, name: str, version: int | None = None) -> DataFrame:
        """Write ``df`` as a new version and return exactly what was written, read back.

        Reading back cuts the lineage: later steps start from the stored files.
        """
        _, path = self._write(df, name, version, None)
        return self.spark.read.parquet(path)

    def publish_split(self, df: DataFrame, name: str, flag: str, version: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Write ``df`` as one version in two parts, by the truth of its column ``flag``, and return (true, false) part.

        One pass over ``df`` feeds both, and they become visible together or not at all.
        """
        _, path = self._write(df, name, version, [flag])
        return tuple(self.read_split([path], flag, truth, df.drop(flag).schema) for truth in (True, False))

    def read_split(self, paths: list[str], flag: str, truth: bool, schema) -> DataFrame:
        """One part of the given versions of a split table, taken together."""
        parts = [f"{path}/{flag}={str(truth).lower()}" for path in paths]
        parts = [part for part in parts if self._fs.exists(self._Path(part))]
        return self.spark.read.schema(schema).parquet(*parts) if parts else self.spark.createDataFrame([], schema)


def load_bars(store: TableStore, bars: DataFrame, name: str = "market_bars") -> int:
    """Write a batch of raw bars under the fixed raw-table schema as a new version.

    Columns are cast to the table's types, so a batch that does not fit
    fails the write and the previous version stays the one readers see.
    """
    return store.write(typed_bars(bars), name)


def typed_bars(bars: DataFrame) -> DataFrame:
    """Raw bars cast to the raw table's column types, in table order."""
    return bars.select(*[bars[f.name].cast(f.dataType).alias(f.name) for f in MARKET_BARS.fields])


class PartitionedTable:
    """A published table kept as per-partition copy-on-write versions.

    Each version folder holds only the partitions that one update touched,
    as ``<column>=<value>`` sub-folders, and becomes visible when its commit
    marker is written after every partition (including emptied ones, written
    as empty folders). A reader takes, for each partition, the newest
    committed version that holds it; with ``append`` it takes all of them.
    An update that touches a few partitions therefore rewrites only those,
    and a version numbered by a micro-batch id is written once.
    """

    MARKER = "_COMMITTED"

    def __init__(self, store: TableStore, name: str, column: str = "_part"):
        self.store = store
        self.name = name
        self.column = column
        self.spark = store.spark
        self._Path = store._Path
        self._fs = store._fs

    def _committed(self, before: int | None = None) -> list[tuple[int, str]]:
        """Committed versions as (number, path), newest first."""
        base = self._Path(self.store._table_dir(self.name))
        if not self._fs.exists(base):
            return []
        found = []
        for status in self._fs.listStatus(base):
            number = status.getPath().getName().split("-", 1)[0]
            if not (status.isDirectory() and number.isdigit()):
                continue
            if before is not None and int(number) >= before:
                continue
            if self._fs.exists(self._Path(status.getPath(), self.MARKER)):
                found.append((int(number), status.getPath().toString()))
        return sorted(found, reverse=True)

    def has_version(self, version: int) -> bool:
        return any(number == version for number, _ in self._committed())

    def _partitions(self, path: str) -> dict[int, str]:
        prefix = f"{self.column}="
        return {int(s.getPath().getName()[len(prefix):]): s.getPath().toString()
                for s in self._fs.listStatus(self._Path(path))
                if s.isDirectory() and s.getPath().getName().startswith(prefix)}

    def paths(self, before: int | None = None, only=None, append: bool = False) -> list[str]:
        wanted = None if only is None else set(only)
        newest: dict[int, list[str]] = {}
        for _, path in self._committed(before):
            for value, part_path in self._partitions(path).items():
                if wanted is not None and value not in wanted:
                    continue
                if append:
                    newest.setdefault(value, []).append(part_path)
                elif value not in newest:
                    newest[value] = [part_path]
            if not append and wanted is not None and wanted <= newest.keys():
                break
        return [p for value in sorted(newest) for p in newest[value]]

    def read(self, schema, before: int | None = None, only=None, append: bool = False) -> DataFrame | None:
        """Rows of the chosen partitions, without the partition column; None if there are none."""
        chosen = self.paths(before, only, append)
        if not chosen:
            return None
        return self.spark.read.schema(schema).parquet(*chosen)

    def write(self, df: DataFrame, version: int, touched) -> None:
        """Commit ``df`` (carrying the partition column) as ``version`` of the ``touched`` partitions."""
        if self.has_version(version):
            return
        path = f"{self.store._table_dir(self.name)}/{version:012d}-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(self.column).mode("errorifexists").parquet(path)
        present = self._partitions(path)
        empty = self.spark.createDataFrame([], df.drop(self.column).schema)
        for value in sorted(set(touched) - set(present)):
            empty.write.mode("errorifexists").parquet(f"{path}/{self.column}={value}")
        self._fs.create(self._Path(path, self.MARKER)).close()
