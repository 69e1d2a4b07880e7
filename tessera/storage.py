"""Committed Parquet tables without a table format.

Plain Parquet has no transactions, and overwriting a path that the same plan reads destroys it.
So every write lands in a new, uniquely named folder and only becomes visible when a row naming
it is appended to a small Parquet manifest. A table is a set of named parts; the newest commit
of each part wins. A replaced table is one part (``all``); an append-only table such as staging
or bronze has one part per run or batch, and a retry of that run or batch replaces only its
own part. Readers never see half-written data, and a failed run leaves nothing visible. Replaced
folders stay, so that earlier versions can still be read, until ``clean_up`` removes them.

One writer per warehouse folder is assumed.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampNTZType

WHOLE_TABLE = "all"
#: A log with this many parts is merged into one by the next part.
MOST_LOG_PARTS = 20

_MANIFEST_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("part", StringType(), False),
    StructField("location", StringType(), True),
    StructField("commit_seq", LongType(), False),
    StructField("committed_at", TimestampNTZType(), False),
])


def delete_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder that the caller wrote itself in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class TableStore:
    """Tables of one warehouse folder, tracked by its manifest."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """``fresh``: the folder was just named for this store and holds nothing yet, so
        there is no manifest to read."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._parts: dict[str, dict[str, str | None]] | None = {} if fresh else None
        self._seq = 0
        self._log: list[tuple[int, str, str, str | None]] = []
        self._made: dict[str, str] = {}  # folders written by this object -> their table

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _load(self) -> dict[str, dict[str, str | None]]:
        if self._parts is None:
            parts: dict[str, dict[str, str | None]] = {}
            try:
                rows = (self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self.manifest_path)
                        .orderBy("commit_seq").collect())
            except AnalysisException:
                rows = []
            for r in rows:
                parts.setdefault(r.table_name, {})[r.part] = r.location
                self._seq = max(self._seq, r.commit_seq)
                self._log.append((r.commit_seq, r.table_name, r.part, r.location))
            self._parts = parts
        return self._parts

    def exists(self, table: str) -> bool:
        return any(loc for loc in self._load().get(table, {}).values())

    def part_names(self, table: str) -> list[str]:
        return sorted(p for p, loc in self._load().get(table, {}).items() if loc)

    def locations(self, table: str) -> list[str]:
        return [self._load()[table][p] for p in self.part_names(table)]

    def new_location(self, table: str, part: str = WHOLE_TABLE) -> str:
        safe = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in part)
        location = f"{self.root}/{table}/{safe}-{uuid.uuid4().hex[:12]}"
        self._made[location] = table
        return location

    def commit(self, changes: list[tuple[str, str, str | None]]) -> None:
        """Make written folders visible, all at once. ``None`` as location drops a part."""
        parts = self._load()
        self._seq += 1
        now = _dt.datetime.now(_dt.UTC).replace(tzinfo=None).isoformat()
        rows = json.dumps([{"table_name": t, "part": p, "location": loc, "commit_seq": self._seq, "committed_at": now}
                           for t, p, loc in changes])
        # As one literal, the rows need no Python worker, which would take longer than writing them.
        (self.spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(rows), ArrayType(_MANIFEST_SCHEMA))))
         .write.mode("append").parquet(self.manifest_path))
        for t, p, loc in changes:
            parts.setdefault(t, {})[p] = loc
            self._log.append((self._seq, t, p, loc))

    def write(self, df: DataFrame, table: str, part: str = WHOLE_TABLE,
              partition_by: list[str] | None = None, commit: bool = True) -> str:
        """Write ``df`` to a new folder for ``table``/``part``; commit it unless told not to."""
        location = self.new_location(table, part)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        if commit:
            self.commit([(table, part, location)])
        return location

    def write_log(self, rows: DataFrame, table: str, part: str, schema: StructType) -> list[tuple[str, str, str | None]]:
        """Write ``rows`` as the new part ``part`` of a log; returns the changes that make it visible.
        Now and then the part also takes over the rows of all earlier ones, so a log that gets a
        part with every load stays quick to read."""
        earlier = self.part_names(table)
        if len(earlier) < MOST_LOG_PARTS:
            earlier = []
        else:
            rows = rows.unionByName(self.read(table, schema).coalesce(1))
        location = self.write(rows, table, part, commit=False)
        return [*[(table, p, None) for p in earlier], (table, part, location)]

    def version(self) -> int:
        """The number of the last commit, for ``read_version``."""
        self._load()
        return self._seq

    def read_version(self, table: str, version: int, schema: StructType) -> DataFrame:
        """``table`` as it was after the commit ``version``, if its folders were not cleaned up."""
        self._load()
        parts = {p: loc for seq, t, p, loc in self._log if t == table and seq <= version}
        locations = [loc for loc in parts.values() if loc]
        if not locations:
            return self._no_rows(schema)
        return self.spark.read.schema(schema).parquet(*locations)

    def _no_rows(self, schema: StructType) -> DataFrame:
        """An empty frame that Spark knows to be empty, so that it plans no shuffle to join it."""
        return self.spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).limit(0)

    def _data_files(self, pattern: str) -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return [f.getPath().toString() for f in files or []]

    def unused_files(self, table: str) -> list[str]:
        """Data files below the table's folder that none of its committed parts reads."""
        used = {loc.rsplit("/", 1)[-1] for loc in self._load().get(table, {}).values() if loc}
        return [f for f in self._data_files(f"{self.root}/{table}/*/part-*") if f.split("/")[-2] not in used]

    def clean_up(self) -> dict[str, int]:
        """Delete the folders that this object wrote and that no table reads any more, because they
        were replaced or never committed; returns the number of data files removed per table.
        Earlier versions, and data frames made of them, cannot be read afterwards."""
        used = [loc for parts in self._load().values() for loc in parts.values() if loc]
        removed: dict[str, int] = {}
        for location, table in list(self._made.items()):
            if any(loc == location or loc.startswith(f"{location}/") for loc in used):
                continue
            files = self._data_files(f"{location}/part-*") + self._data_files(f"{location}/*/part-*")
            delete_folder(self.spark, location)
            removed[table] = removed.get(table, 0) + len(files)
            del self._made[location]
        return removed

    def read(self, table: str, schema: StructType | None = None,
             parts: list[str] | None = None) -> DataFrame:
        """The committed contents of ``table`` (optionally only some parts).

        With no committed part, an empty frame of ``schema``.
        """
        names = self.part_names(table) if parts is None else [
            p for p in parts if self._load().get(table, {}).get(p)]
        locations = [self._load()[table][p] for p in names]
        if not locations:
            if schema is None:
                raise KeyError(f"table {table} has no committed data")
            return self._no_rows(schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*locations)

