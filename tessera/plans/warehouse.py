"""The incremental warehouse: staging -> bronze -> silver -> dimensions and fact -> mark.

Layout below the warehouse folder (every table is tracked by ``tessera.storage.TableStore``):

* ``staging``      one part per load run; accepted and quarantined lines of the run, told
                   apart by the ``quarantined`` column (one pass writes both; the filter on it
                   is pushed into the Parquet scan).
* ``loaded_files`` one part per load run; the files the run staged. Later runs skip them.
* ``contents``     what each file held that was loaded by content.
* ``state``        the high-water marks, one part per extract (plus the seeded history).
* ``bronze``, ``silver``, ``factsales``  one part per extract window, named by its lower bound;
                   a retry or a backfill of the same window replaces that part.
* ``fact_by_sale`` names the fact parts that hold one row, the latest, per sale instead of one per
                   silver row; it points at the same folders.
* ``dim_*``        one part, replaced by each load.

A refresh moves the mark last, so a run that stops anywhere can simply be run again.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from tessera.operators import dimensions as dimension_ops
from tessera.operators import marks as mark_ops
from tessera.operators import staging as staging_ops
from tessera.functions.identifiers import date_label, date_number
from tessera.operators.dimensions import ALL_DIMENSIONS, DimensionSpec
from tessera.operators.enrich import enrich
from tessera.operators.facts import FACT_KEYS, GRAIN, MEASURES, build_fact, look_up_keys
from tessera.operators.schemas import (CONTENTS_DDL, FACT_DDL, LOADED_FILES_DDL, SILVER_DDL, STAGING_COLUMNS,
                                       STAGING_DDL, STATE_DDL, TABLE_DDL, schema_of)
from tessera.operators import upsert as upsert_ops
from tessera.operators.upsert import latest_rows
from tessera.storage import WHOLE_TABLE, TableStore

_BAD_FIELD = StructType([StructField("column_name", StringType(), True),
                         StructField("raw_value", StringType(), True)])
_PARSED_SCHEMA = StructType(schema_of(STAGING_DDL).fields + [
    StructField("bad_fields", ArrayType(_BAD_FIELD), True),
    StructField("quarantined", BooleanType(), True)])
#: Tables that other tools read by name.
NAMED_TABLES = ["staging", "state", "silver", "dim_model", "dim_branch", "dim_dealer", "dim_date", "factsales"]
_NO_LOWER_BOUND = "lo=none"
MOST_WRITES_AT_ONCE = 8
#: What each named table showed last, so that only changed ones are named again.
_shown: dict[tuple[str, str], list[str]] = {}


def _fact_key_match(increment: DataFrame) -> tuple[DataFrame, F.Column]:
    """The increment's four keys (renamed) and a null-safe equality with a fact row's keys."""
    keys = increment.select(*[F.col(k).alias(f"_s_{k}") for k in FACT_KEYS])
    cond = F.lit(True)
    for k in FACT_KEYS:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_s_{k}"))
    return keys, cond


def _folder_read() -> F.Column:
    """The name of the folder that holds the file a row is read from. It is worked out for every row,
    for which a regular expression would take longer than reading and writing the row."""
    return F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)


def _latest_sales(silver: DataFrame) -> DataFrame:
    """The measures on the latest row of each sale."""
    return latest_rows(silver, GRAIN, ["file_time", "source_file", "line_no"], [*GRAIN, *MEASURES])


class RefreshStopped(RuntimeError):
    """Raised when a refresh is asked to stop after a step (used to rehearse recovery)."""


@dataclass
class BatchWindow:
    lo: str | None
    hi: str | None
    name: str | None = None

    @property
    def part(self) -> str:
        if self.name is not None:
            return self.name
        return _NO_LOWER_BOUND if self.lo is None else f"lo={self.lo}"


class Warehouse:
    """One warehouse folder. ``namespace`` prefixes its catalog schemas."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "tessera",
                 fresh: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.store = TableStore(spark, self.root, fresh=fresh)

    # ----------------------------------------------------------------- schemas and tables
    def setup(self) -> None:
        """Create the staging, silver and gold schemas and their typed, named tables in the session
        catalog. Running it again changes nothing."""
        self.publish()

    def publish(self) -> None:
        """Point the named tables at the rows committed now, creating what is missing. A second
        warehouse of the same ``namespace`` takes the names over."""
        for schema in sorted({self.catalog_table(t).split(".")[0] for t in NAMED_TABLES}):
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        for table in NAMED_TABLES:
            name = self.catalog_table(table)
            held = self.store.locations(table) if self.store.exists(table) else []
            key = (self.spark.sparkContext.applicationId, name)
            if _shown.get(key) == held and self.spark.catalog.tableExists(name):
                continue
            columns = [(f.name, f.dataType.simpleString()) for f in schema_of(TABLE_DDL[table]).fields]
            if held:
                rows = f"SELECT {', '.join(c for c, _ in columns)} FROM parquet.`{self._path_of(table)}`"
                if table == "staging":
                    rows += " WHERE NOT quarantined"
            else:
                empty = ", ".join(f"CAST(NULL AS {kind}) AS {c}" for c, kind in columns)
                rows = f"SELECT {empty} WHERE false"
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {rows}")
            _shown[key] = held

    def register_views(self) -> list[str]:
        """Temporary views ``<namespace>_<table>`` over the committed contents of every table,
        for plain SQL; the views read the folders committed when they were made."""
        readers = {"staging": self.staging, "rejects": self.rejects, "state": self.marks,
                   "bronze": self.bronze, "silver": self.silver, "factsales": self.fact,
                   **{spec.table: (lambda s=spec: self.dimension(s)) for spec in ALL_DIMENSIONS}}
        names = []
        for table, read in readers.items():
            name = f"{self.namespace}_{table}"
            read().createOrReplaceTempView(name)
            names.append(name)
        return names

    def sql_on_path(self, table: str, select: str = "*") -> DataFrame:
        """``SELECT <select> FROM parquet.`<path>` ``, as plain Spark SQL over a Parquet path that
        covers the table's committed parts and nothing else."""
        return self.spark.sql(f"SELECT {select} FROM parquet.`{self._path_of(table)}`")

    def _path_of(self, table: str) -> str:
        folder = f"{self.root}/{table}/"
        return folder + "{" + ",".join(loc.removeprefix(folder) for loc in self.store.locations(table)) + "}"

    def catalog_table(self, table: str) -> str:
        schema = {"staging": "staging", "state": "staging", "silver": "silver"}.get(table, "gold")
        return f"{self.namespace}_{schema}.{table}"

    # ----------------------------------------------------------------------------- reads
    def _parsed(self) -> DataFrame:
        return self.store.read("staging", _PARSED_SCHEMA)

    def staging(self) -> DataFrame:
        return self._parsed().where(~F.col("quarantined")).select(*STAGING_COLUMNS)

    def staging_past(self, lo: str | None) -> DataFrame:
        """Staged rows of the load runs that hold a well-formed Date_ID above ``lo``; the
        loaded-files log says which, so older runs are not read at all."""
        if lo is None:
            return self.staging()
        runs = [r[0] for r in self.loaded_files().where(F.col("max_date_id") > F.lit(lo))
                .select("run_id").distinct().collect()]
        parsed = self.store.read("staging", _PARSED_SCHEMA, [f"run={r}" for r in runs])
        return parsed.where(~F.col("quarantined")).select(*STAGING_COLUMNS)

    def rejects(self) -> DataFrame:
        return staging_ops.rejected_fields(self._parsed())

    def rejected_lines(self) -> DataFrame:
        return self._parsed().where(F.col("quarantined")).select(*STAGING_COLUMNS, "bad_fields")

    def loaded_files(self) -> DataFrame:
        return self.store.read("loaded_files", schema_of(LOADED_FILES_DDL))

    def marks(self) -> DataFrame:
        return self.store.read("state", schema_of(STATE_DDL))

    def bronze(self, parts: list[str] | None = None) -> DataFrame:
        return self.store.read("bronze", schema_of(STAGING_DDL), parts)

    def silver(self, parts: list[str] | None = None) -> DataFrame:
        return self.store.read("silver", schema_of(SILVER_DDL), parts)

    def dimension(self, spec: DimensionSpec) -> DataFrame:
        return self.store.read(spec.table, schema_of(TABLE_DDL[spec.table]))

    def dimensions(self) -> dict[DimensionSpec, DataFrame]:
        return {spec: self.dimension(spec) for spec in ALL_DIMENSIONS}

    def fact(self) -> DataFrame:
        return self.store.read("factsales", schema_of(FACT_DDL))

    # ------------------------------------------------------------------------ staging load
    def seed_marks(self, marks: DataFrame) -> None:
        """Start the mark history from an existing mark table (once)."""
        if not self.store.exists("state"):
            self.store.write(marks.select("last_load", "set_at"), "state", "seed")

    def _at_once(self, writers: Sequence[Callable[[], list]]) -> list:
        """The changes of several writes, some of which run at the same time."""
        with ThreadPoolExecutor(min(len(writers), MOST_WRITES_AT_ONCE)) as threads:
            running = [threads.submit(inheritable_thread_target(self.spark)(w)) for w in writers]
            return [change for r in running for change in r.result()]

    def stage_run(self, landed: DataFrame, copies: bool = True,
                  derived: Sequence[Callable[[DataFrame], list]] = ()) -> tuple[str, list] | None:
        """Write the staging run of files not loaded before, without making it visible.

        Returns the run id and the manifest changes that publish it, or None when no file
        was new. Accepted and quarantined lines are written in one pass. Without ``copies``, no line of
        ``landed`` is there twice, so none are looked for. Each function in ``derived`` gets the accepted
        rows, writes a table made of them and returns its changes.
        """
        new = staging_ops.new_files_only(landed, self.loaded_files())
        parsed = staging_ops.parse_lines(staging_ops.first_landings(new) if copies else new)
        run_id = _dt.datetime.now(_dt.UTC).strftime("%Y%m%d%H%M%S") + "-" + uuid.uuid4().hex[:8]
        part = f"run={run_id}"
        seen = Observation(f"lines_{run_id}")
        location = self.store.write(parsed.observe(seen, F.count(F.lit(1)).alias("n")), "staging", part, commit=False)
        if not seen.get["n"]:
            return None
        changes = self._at_once([lambda: self._log_files(location, run_id),
                                 *[lambda d=d: d(self.staged_at(location)) for d in derived]])
        return run_id, [("staging", part, location), *changes]

    def _log_files(self, location: str, run_id: str) -> list[tuple[str, str, str | None]]:
        """Log the files whose lines the staging run at ``location`` holds."""
        written = self.spark.read.schema(_PARSED_SCHEMA).parquet(location)
        accepted_date = F.when(~F.col("quarantined"), date_number(F.col("Date_ID")))
        files = (written.groupBy("source_file").agg(F.max("file_time").alias("file_time"),
                                                    F.count(F.lit(1)).alias("lines"),
                                                    F.max(accepted_date).alias("newest"))
                 .select("source_file", "file_time", F.lit(run_id).alias("run_id"), "lines",
                         date_label(F.col("newest")).alias("max_date_id")))
        return self.store.write_log(files, "loaded_files", f"run={run_id}", schema_of(LOADED_FILES_DDL))

    def staged_at(self, location: str) -> DataFrame:
        """Accepted rows of a staging run written at ``location`` (committed or not yet)."""
        return (self.spark.read.schema(_PARSED_SCHEMA).parquet(location)
                .where(~F.col("quarantined")).select(*STAGING_COLUMNS))

    def load_staging(self, landed: DataFrame) -> str | None:
        """Stage the lines of files not loaded before; returns the run id, or None when nothing
        was new. The run and its file list become visible together."""
        staged = self.stage_run(landed)
        if staged is None:
            return None
        run_id, changes = staged
        self.store.commit(changes)
        return run_id

    def load_contents(self, landed: DataFrame, folder: str) -> str | None:
        """As ``load_staging``, but files are told apart by what they hold. A copy of a loaded file adds
        nothing, whatever its name, and different files of one name all load.

        ``landed`` has ``landing``, each file's path; the path below ``folder`` becomes its
        ``source_file``. What each loaded file held is recorded with it.
        """
        known = self.store.read("contents", schema_of(CONTENTS_DDL))
        location = self.store.write(staging_ops.new_contents(landed, known), "contents", commit=False)
        new = self.spark.read.schema(schema_of(CONTENTS_DDL)).parquet(location)
        if new.isEmpty():  # the files need not be read again
            return None
        name = F.regexp_replace("landing", F.lit("^.*" + re.escape(folder.rstrip("/").split(":")[-1].lstrip("/")) + "/"), F.lit(""))
        lines = landed.join(new.select("landing"), "landing", "left_semi").withColumn("source_file", name)
        staged = self.stage_run(lines.drop("landing"))
        if staged is None:
            return None
        run_id, changes = staged
        self.store.commit([*changes, ("contents", f"run={run_id}", location)])
        return run_id

    # ---------------------------------------------------------------------------- extract
    def plan_window(self) -> BatchWindow:
        """The next extract window ``(mark, hi]``. If an earlier attempt already committed the
        bronze part of this window (it stopped before moving the mark), its upper bound is
        reused, so a retry extracts exactly the same rows."""
        lo = mark_ops.current_mark(self.marks())
        window = BatchWindow(lo, None)
        if window.part in self.store.part_names("bronze"):
            window.hi = self.bronze([window.part]).agg(F.max("Date_ID")).first()[0]
        else:
            window.hi = self.loaded_files().agg(F.max("max_date_id")).first()[0]
        return window

    def extract(self, window: BatchWindow, commit: bool = True) -> tuple[int, str | None]:
        """Write the bronze part of ``window``; returns its row count and folder (None when
        empty). With ``commit`` the part becomes visible at once."""
        batch = mark_ops.in_window(self.staging_past(window.lo), window.lo, window.hi)
        seen = Observation(f"bronze_{uuid.uuid4().hex[:8]}")
        location = self.store.write(batch.observe(seen, F.count(F.lit(1)).alias("n")), "bronze",
                                    window.part, commit=False)
        n = seen.get["n"]
        if not n:
            return 0, None
        if commit:
            self.store.commit([("bronze", window.part, location)])
        return n, location

    def advance_mark(self, window: BatchWindow) -> None:
        """Append the window's upper bound to the mark history."""
        now = _dt.datetime.now(_dt.UTC).replace(tzinfo=None)
        row = self.spark.createDataFrame([(window.hi, now)], STATE_DDL)
        location = self.store.write(row, "state", f"mark={window.hi}", commit=False)
        self.store.commit([("state", f"mark={window.hi}", location)])

    # ----------------------------------------------------------------- silver and gold
    def write_silver(self, window: BatchWindow, bronze_location: str | None = None,
                     commit: bool = True) -> str:
        """Enrich the window's bronze rows into its silver part (read from ``bronze_location``
        when bronze is not committed yet)."""
        bronze = (self.bronze([window.part]) if bronze_location is None else
                  self.spark.read.schema(schema_of(STAGING_DDL)).parquet(bronze_location))
        return self.store.write(enrich(bronze), "silver", window.part, commit=commit)

    def load_dimensions(self, window: BatchWindow, specs: Sequence[DimensionSpec] = ALL_DIMENSIONS,
                        keep_newer: bool = False) -> None:
        """Upsert dimensions from the window's silver rows (a build when empty). ``keep_newer``: the
        window may be older than what is loaded, so its members take their attributes from all
        silver rows, the latest of which may lie outside it."""
        batch = self.silver([window.part])

        def load(spec: DimensionSpec) -> list[tuple[str, str, str]]:
            rows = batch
            if keep_newer and spec.attributes:
                rows = self.silver().join(batch.select(spec.business_key).distinct(), spec.business_key, "left_semi")
            if self.store.exists(spec.table):
                merged = dimension_ops.upsert(self.dimension(spec), rows, spec)
            else:
                merged = dimension_ops.build(rows, spec)
            return [(spec.table, WHOLE_TABLE, self.store.write(merged, spec.table, commit=False))]

        if specs:
            self.store.commit(self._at_once([lambda s=spec: load(s) for spec in specs]))

    def load_fact(self, window: BatchWindow, mode: str = "build") -> None:
        """``build``: the window's fact part holds one row per silver row of the window.
        ``upsert``: the window's silver rows are reduced to the latest row per sale and
        upserted on the four surrogate keys into the whole fact."""
        rows = self.silver([window.part])
        dims = self.dimensions()
        if mode == "build":
            location = self.store.write(build_fact(rows, dims), "factsales", window.part, commit=False)
            self.store.commit([("factsales", window.part, location), ("fact_by_sale", window.part, None)])
            return
        self.upsert_fact(build_fact(_latest_sales(rows), dims), window.part)

    def upsert_fact(self, increment: DataFrame, part: str) -> None:
        """Upsert fact rows (one per four keys) on the four surrogate keys.

        The increment becomes the fact part ``part``. Only the other parts that hold a row
        with a matching key are rewritten, without those rows. They are found by one
        semi-join over the key columns, narrowed to the increment's date-key range so Parquet
        statistics skip the row groups of unrelated windows.
        """
        inc_location = self.store.write(increment, "factsales", part, commit=False)
        inc = self.spark.read.schema(schema_of(FACT_DDL)).parquet(inc_location)
        # What was written is checked before it becomes visible, so the increment is worked out once.
        if self.store.exists("factsales") and upsert_ops.duplicate_keys(inc, FACT_KEYS).limit(1).count():
            raise upsert_ops.DuplicateSourceKey("fact increment repeats a sale's four keys")
        others = {p: loc for p, loc in zip(self.store.part_names("factsales"),
                                           self.store.locations("factsales")) if p != part}
        changes = [("factsales", part, inc_location), ("fact_by_sale", part, inc_location)]
        if others:
            lo, hi, has_null = inc.agg(F.min("dim_date_key"), F.max("dim_date_key"),
                                       F.max(F.col("dim_date_key").isNull())).first()
            target = self.spark.read.schema(schema_of(FACT_DDL)).parquet(*others.values())
            in_range = F.col("dim_date_key").between(lo, hi) if lo is not None else F.lit(False)
            if has_null:
                in_range = in_range | F.col("dim_date_key").isNull()
            keys, cond = _fact_key_match(inc)
            # A part's folder has a name of its own, so it is known however its path is spelled.
            folder = _folder_read()
            hit = {r[0] for r in target.where(in_range).select(*FACT_KEYS, folder.alias("folder"))
                   .join(keys, cond, "left_semi").select("folder").distinct().collect()}
            hit_parts = {p for p, loc in others.items() if unquote(loc.rsplit("/", 1)[-1]) in {unquote(h) for h in hit}}
            for p in sorted(hit_parts):
                rows = self.store.read("factsales", schema_of(FACT_DDL), [p])
                kept = rows.join(keys, cond, "left_anti")
                changes.append(("factsales", p, self.store.write(kept, "factsales", p, commit=False)))
        self.store.commit(changes)

    def load_window(self, window: BatchWindow, fact_mode: str = "build",
                    stop_after: str | None = None, dimensions: Sequence[DimensionSpec] = ALL_DIMENSIONS,
                    fact: bool = True, publish: bool = True) -> int:
        """Bronze, silver, dimensions and fact for one window, then their names; returns the batch
        size. Naming fewer ``dimensions``, and leaving out the ``fact`` or the names, saves the work
        of layers nobody will read."""
        n, bronze_location = self.extract(window, commit=False)
        if n == 0:
            return 0
        silver_location = self.write_silver(window, bronze_location, commit=False)
        self.store.commit([("bronze", window.part, bronze_location),
                           ("silver", window.part, silver_location)])
        self.load_dimensions(window, dimensions)
        if stop_after == "dimensions":
            raise RefreshStopped("stopped after the dimensions were written")
        if fact:
            self.load_fact(window, fact_mode)
        if publish:
            self.publish()
        return n

    def _parts_holding(self, table: str, rows: DataFrame) -> list[str]:
        """Parts of ``table`` that any of ``rows``, read from it, comes from."""
        part_of = {loc.rsplit("/", 1)[-1]: part for part, loc in
                   zip(self.store.part_names(table), self.store.locations(table), strict=True)}
        # A part's folder has a name of its own, so it is known however its path is spelled.
        folder = _folder_read()
        return sorted(part_of[r[0]] for r in rows.select(folder.alias("folder")).distinct().collect())

    def withdraw_file(self, source_file: str) -> int:
        """Take a landed file out of every layer, as if it had never come; returns the number of
        parts rewritten.

        Its lines leave staging, the quarantine, bronze and silver. In the fact, the sales that it
        held are worked out again from the silver rows of other files, so a sale that it had revised
        has the measures of the latest version left. Only parts that hold lines of the file are
        rewritten. Dimension members, their keys and the marks stay. The file counts as not loaded, so
        a corrected one of the same name can land. Withdrawing it again changes nothing.
        """
        of_file, dims = F.col("source_file") == source_file, self.dimensions()
        schemas = {"staging": _PARSED_SCHEMA, "loaded_files": schema_of(LOADED_FILES_DDL),
                   "bronze": schema_of(STAGING_DDL), "silver": schema_of(SILVER_DDL)}
        held = [(table, part) for table, schema in schemas.items() if self.store.exists(table)
                for part in self._parts_holding(table, self.store.read(table, schema).where(of_file))]

        def rest_of(table: str, part: str) -> list[tuple[str, str, str]]:
            rows = self.store.read(table, schemas[table], [part]).where(~of_file)
            return [(table, part, self.store.write(rows, table, part, commit=False))]

        writers = [lambda t=table, p=part: rest_of(t, p) for table, part in held]
        writers += [lambda p=part: self._fact_without(p, self.silver([p]), of_file, dims) for table, part in held
                    if table == "silver" and part in self.store.part_names("factsales")]
        changes = self._at_once(writers) if writers else []
        if changes:
            self.store.commit(changes)
            self.publish()
        return len(changes)

    def _fact_without(self, part: str, silver: DataFrame, gone: F.Column,
                      dims: dict[DimensionSpec, DataFrame]) -> list[tuple[str, str, str]]:
        """The fact part with the sales of the ``gone`` silver rows worked out again from the others."""
        sales = silver.where(gone).select(*[F.col(c).alias(f"_g_{c}") for c in GRAIN]).distinct()
        same = F.lit(True)
        for c in GRAIN:
            same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
        left = silver.where(~gone).join(sales, same, "left_semi")
        by_sale = part in self.store.part_names("fact_by_sale")
        again = build_fact(_latest_sales(left) if by_sale else left, dims)
        keys, match = _fact_key_match(look_up_keys(sales.toDF(*GRAIN), dims))
        kept = self.store.read("factsales", schema_of(FACT_DDL), [part]).join(keys, match, "left_anti")
        location = self.store.write(kept.unionByName(again), "factsales", part, commit=False)
        return [("factsales", part, location)] + ([("fact_by_sale", part, location)] if by_sale else [])

    def clean_up(self) -> DataFrame:
        """Delete what replaced and repeated loads of this object left behind. Returns per table its
        rows and revenue (null for dimensions), the data files removed, and those still unused."""
        removed = self.store.clean_up()
        readers = {"staging": self.staging(), "bronze": self.bronze(), "silver": self.silver(),
                   **{spec.table: self.dimension(spec) for spec in ALL_DIMENSIONS}, "factsales": self.fact()}
        counts = None
        for table, rows in readers.items():
            revenue = F.coalesce(F.sum("Revenue"), F.lit(0)) if "Revenue" in rows.columns else F.lit(None)
            row = rows.agg(F.count("*").alias("row_count"), revenue.cast("bigint").alias("revenue")).select(
                F.lit(table).alias("table_name"), "row_count", "revenue",
                F.lit(removed.get(table, 0)).cast("bigint").alias("files_removed"),
                F.lit(len(self.store.unused_files(table))).cast("bigint").alias("files_unused"))
            counts = row if counts is None else counts.unionByName(row)
        return counts

    def backfill(self, lo: str | None, hi: str) -> int:
        """Load the sales dated after ``lo`` up to ``hi`` again, late and revised ones included, and
        carry them to the fact, where each of these sales has one row, its latest. Their rows in
        other bronze and silver parts are replaced; dimension members keep their keys and the marks
        stay. Running it again changes nothing. Returns the number of rows."""
        window = BatchWindow(lo, hi, name=f"again={lo or 'start'}..{hi}")
        n, bronze = self.extract(window, commit=False)
        if n == 0:
            return 0
        silver = self.write_silver(window, bronze, commit=False)
        changes = [("bronze", window.part, bronze), ("silver", window.part, silver)]
        inside = (F.col("Date_ID") > lo if lo is not None else F.lit(True)) & (F.col("Date_ID") <= hi)

        def rest_of(table: str, part: str) -> list[tuple[str, str, str]]:
            rows = self.store.read(table, parts=[part]).where(~inside)
            return [(table, part, self.store.write(rows, table, part, commit=False))]

        writers = []
        for table in ("bronze", "silver"):
            schema = schema_of(TABLE_DDL.get(table, STAGING_DDL))
            if self.store.exists(table):
                held = self._parts_holding(table, mark_ops.in_window(self.store.read(table, schema), lo, hi))
                writers += [lambda t=table, p=part: rest_of(t, p) for part in held if part != window.part]
        self.store.commit(changes + (self._at_once(writers) if writers else []))
        self.load_dimensions(window, keep_newer=True)
        self.load_fact(window, "upsert")
        self.publish()
        return n

    # ---------------------------------------------------------------------------- refresh
    def refresh(self, landed: DataFrame, stop_after: str | None = None,
                mode: str = "incremental") -> DataFrame:
        """Stage new files, extract past the mark, enrich, load dimensions and the fact, then
        move the mark. Stops at the first failed step; running it again resumes safely.

        ``mode="full"`` afterwards rebuilds every dimension and the fact from all silver
        batches (see ``full_rebuild``).
        """
        if mode not in ("incremental", "full"):
            raise ValueError(f"unknown refresh mode {mode!r}")
        self.load_landed(landed, stop_after)
        if mode == "full" and self.store.exists("silver"):
            self.full_rebuild()
        return self.report()

    def load_landed(self, landed: DataFrame, stop_after: str | None = None) -> None:
        """The steps of an incremental refresh, without its report, which looks into every table."""
        self.load_staging(landed)
        window = self.plan_window()
        if window.hi is not None and (window.lo is None or window.hi > window.lo):
            if self.load_window(window, "build", stop_after, publish=False):
                self.advance_mark(window)
        self.publish()

    def full_rebuild(self) -> None:
        """Rebuild every dimension and the fact from all silver parts, replacing the gold
        tables (new folders; the old ones are never read and overwritten by the same plan)."""
        rows = self.silver()
        changes = []
        for spec in ALL_DIMENSIONS:
            changes.append((spec.table, WHOLE_TABLE,
                            self.store.write(dimension_ops.build(rows, spec), spec.table,
                                             commit=False)))
        self.store.commit(changes)
        # One fact part per silver part, under its name, so that a refresh that stopped before the
        # rebuild replaces its own part when it is run again.
        parts = {loc.rsplit("/", 1)[-1]: p for p, loc in
                 zip(self.store.part_names("silver"), self.store.locations("silver"), strict=True)}
        folder = _folder_read()
        facts = build_fact(rows.withColumn("silver", folder), self.dimensions(), keep=["silver"])
        location = self.store.write(facts, "factsales", partition_by=["silver"], commit=False)
        written = {r[0] for r in self.spark.read.parquet(location).select("silver").distinct().collect()} if parts else set()
        changes = [(t, p, None) for t in ("factsales", "fact_by_sale") for p in self.store.part_names(t)]
        self.store.commit(changes + [("factsales", parts[f], f"{location}/silver={f}") for f in sorted(written)])
        self.publish()

    def report(self) -> DataFrame:
        """Rows held by each table, as one job."""
        counts = [
            ("staging", self.staging()),
            ("rejects", self.rejected_lines()),
            ("bronze", self.bronze()),
            ("silver", self.silver()),
            *[(spec.table, self.dimension(spec)) for spec in ALL_DIMENSIONS],
            ("factsales", self.fact()),
        ]
        frames = [df.agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(name).alias("table_name"), "row_count") for name, df in counts]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
