"""Named warehouse jobs over a folder of input tables.

Each function takes a session and the folder holding ``car_sales_feed.parquet`` and
``load_marks.parquet`` and returns a DataFrame. Jobs whose point is a write (staging, bronze,
silver, gold, marks) run in a fresh warehouse folder below the session's shared folder and
return what they wrote, read back. Reports that only need silver rows derive them from the feed
without writing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import dimensions as dims_ops
from tessera.operators import marks as mark_ops
from tessera.operators import reports, sketches
from tessera.operators import staging as staging_ops
from tessera.operators.dimensions import (ALL_DIMENSIONS, BRANCH, DATE, DEALER,
                                          DIMENSION_NAMES, MODEL, DimensionSpec)
from tessera.operators.changes import name_history, sale_changes
from tessera.operators.enrich import enrich, well_formed
from tessera.operators.facts import GRAIN, through_dimensions
from tessera.operators.schemas import FACT_DDL, STATE_DDL, schema_of
from tessera.operators.upsert import latest_per_key
from tessera.plans.warehouse import BatchWindow, RefreshStopped, Warehouse
from tessera.session import new_work_folder
from tessera.sources.tables import read_table


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "car_sales_feed")


def _marks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_marks")


def _wall_clock(at: datetime) -> Column:
    """``at`` as it reads, whatever time zone this machine is in."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_work_folder(spark, purpose), fresh=True)


def silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of a first load (no mark), derived from the feed without writing."""
    return enrich(well_formed(staging_ops.staged_rows(staging_ops.stage(_feed(spark, folder)))))


def first_load(spark: SparkSession, folder: str, purpose: str,
               dimensions: Sequence[DimensionSpec] = ALL_DIMENSIONS, fact: bool = True) -> Warehouse:
    """A warehouse after one load from nothing: no mark, every well-formed row. Only the layers
    asked for are written."""
    wh = _warehouse(spark, purpose)
    wh.load_staging(_feed(spark, folder))
    wh.load_window(wh.plan_window(), dimensions=dimensions, fact=fact, publish=False)
    return wh


def two_loads(spark: SparkSession, folder: str, purpose: str, dimensions: Sequence[DimensionSpec] = ALL_DIMENSIONS,
              fact: bool = True, publish: bool = False) -> tuple[Warehouse, dict]:
    """A warehouse loaded in two windows split at the current stored mark m: rows up to m
    (built into empty gold tables), then the rows past m (upserted). Returns the warehouse
    and the dimensions as they stood after the first window. Only the layers asked for are written."""
    wh = _warehouse(spark, purpose)
    wh.load_staging(_feed(spark, folder))
    m = mark_ops.current_mark(_marks(spark, folder))
    first = BatchWindow(None, m)
    wh.load_window(first, "build", dimensions=dimensions, fact=fact, publish=publish)
    after_first = wh.dimensions()
    hi = wh.loaded_files().agg(F.max("max_date_id")).first()[0]
    if hi is not None and (m is None or hi > m):
        wh.load_window(BatchWindow(m, hi), "upsert", dimensions=dimensions, fact=fact, publish=publish)
    return wh, after_first


# ------------------------------------------------------------------------------ staging
def sales_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "staging-load")
    wh.load_staging(_feed(spark, folder))
    return wh.staging()


def sales_staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "staging-rejects")
    wh.load_staging(_feed(spark, folder))
    return wh.rejects()


def sales_file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: landings, distinct lines, staged and rejected lines. The files are
    loaded twice; the second load stages nothing, so the counts are those of one load."""
    feed = _feed(spark, folder)
    wh = _warehouse(spark, "file-audit")
    wh.load_staging(feed)
    wh.load_staging(feed)
    per_line = feed.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.max("file_time").alias("file_time"))
    per_file = per_line.groupBy("source_file").agg(
        F.max("file_time").alias("file_time"), F.max("copies").alias("times_landed"),
        F.count(F.lit(1)).alias("distinct_lines"))
    staged = wh.staging().groupBy("source_file").agg(F.count(F.lit(1)).alias("staged_lines"))
    rejected = wh.rejected_lines().groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rejected_lines"))
    out = per_file.join(staged, "source_file", "left").join(rejected, "source_file", "left")
    return out.select("source_file", "file_time", "times_landed", "distinct_lines",
                      F.coalesce("staged_lines", F.lit(0)).cast("bigint").alias("staged_lines"),
                      F.coalesce("rejected_lines", F.lit(0)).cast("bigint")
                      .alias("rejected_lines"))


def staging_second_run_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the files landed by the newest mark time, then all files; return what the
    second run appended."""
    feed = _feed(spark, folder)
    cutoff = _marks(spark, folder).agg(F.max("set_at")).first()[0]
    wh = _warehouse(spark, "second-run")
    first = feed.where(F.col("file_time") <= _wall_clock(cutoff)) if cutoff else feed.limit(0)
    wh.load_staging(first)
    run = wh.load_staging(feed)
    if run is None:
        return wh.staging().limit(0)
    part = f"run={run}"
    parsed = wh.store.read("staging", wh._parsed().schema, [part])
    return staging_ops.staged_rows(parsed)


# --------------------------------------------------------------------------- the mark
def high_water_mark_read(spark: SparkSession, folder: str) -> DataFrame:
    return mark_ops.current_mark_row(_marks(spark, folder))


def _extract_once(spark: SparkSession, folder: str, purpose: str) -> tuple[Warehouse, BatchWindow]:
    wh = _warehouse(spark, purpose)
    wh.seed_marks(_marks(spark, folder))
    wh.load_staging(_feed(spark, folder))
    window = wh.plan_window()
    if window.hi is not None and (window.lo is None or window.hi > window.lo):
        if wh.extract(window)[0]:
            wh.advance_mark(window)
    return wh, window


def sales_increment_extract(spark: SparkSession, folder: str) -> DataFrame:
    wh, window = _extract_once(spark, folder, "extract")
    return wh.bronze([window.part])


def mark_advance(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _extract_once(spark, folder, "mark-advance")
    return wh.marks()


def sales_window_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Re-extract the window between the two newest marks into its bronze part."""
    marks = _marks(spark, folder)
    wh = _warehouse(spark, "backfill")
    wh.seed_marks(marks)
    wh.load_staging(_feed(spark, folder))
    lo, hi = mark_ops.two_newest_marks(marks)
    window = BatchWindow(lo, hi)
    wh.extract(window)
    return wh.bronze([window.part])


def late_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    staged = staging_ops.staged_rows(staging_ops.stage(_feed(spark, folder)))
    return mark_ops.late_rows(staged, _marks(spark, folder))


# ----------------------------------------------------------------------------- silver
def silver_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return first_load(spark, folder, "silver", dimensions=(), fact=False).silver()


def silver_enrich_increment(spark: SparkSession, folder: str) -> DataFrame:
    wh, window = _extract_once(spark, folder, "silver-increment")
    wh.write_silver(window)
    return wh.silver([window.part])


# -------------------------------------------------------------------- dimensions, fact
def _dimension_build(spec: DimensionSpec):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return first_load(spark, folder, spec.table, (spec,), fact=False).dimension(spec)
    run.__name__ = f"{spec.table}_build"
    run.__doc__ = f"The {DIMENSION_NAMES[spec]} dimension after a first load."
    return run


def _dimension_incremental(spec: DimensionSpec):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        wh, _ = two_loads(spark, folder, f"{spec.table}-incremental", (spec,), fact=False)
        return wh.dimension(spec)
    run.__name__ = f"{spec.table}_incremental"
    run.__doc__ = f"The {DIMENSION_NAMES[spec]} dimension after two loads split at the mark."
    return run


dim_model_build = _dimension_build(MODEL)
dim_branch_build = _dimension_build(BRANCH)
dim_dealer_build = _dimension_build(DEALER)
dim_date_build = _dimension_build(DATE)
dim_model_incremental = _dimension_incremental(MODEL)
dim_branch_incremental = _dimension_incremental(BRANCH)
dim_dealer_incremental = _dimension_incremental(DEALER)
dim_date_incremental = _dimension_incremental(DATE)


def fact_sales_build(spark: SparkSession, folder: str) -> DataFrame:
    return first_load(spark, folder, "fact-build").fact()


def fact_sales_incremental(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = two_loads(spark, folder, "fact-incremental")
    return wh.fact()


def new_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys the increment past the mark adds, with the keys they receive."""
    wh, before = two_loads(spark, folder, "new-members", fact=False)
    frames = []
    for spec in ALL_DIMENSIONS:
        added = wh.dimension(spec).join(before[spec].select(spec.business_key),
                                        spec.business_key, "left_anti")
        frames.append(added.select(F.lit(DIMENSION_NAMES[spec]).alias("dimension"),
                                   F.col(spec.business_key).alias("business_key"),
                                   F.col(spec.surrogate_key).alias("new_key")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def star_revenue_by_category_branch(spark: SparkSession, folder: str) -> DataFrame:
    wh = first_load(spark, folder, "star")
    return reports.star_revenue_by_category_branch(wh.fact(), wh.dimension(MODEL),
                                                   wh.dimension(BRANCH))


def fact_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    wh = first_load(spark, folder, "key-coverage")
    return reports.fact_key_coverage(wh.fact(), DIMENSION_NAMES)


def gold_tables_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale of the star with its members' attributes, read through the named gold tables."""
    wh, _ = two_loads(spark, folder, "gold-by-name", publish=True)
    out = spark.table(wh.catalog_table("factsales"))
    for spec in ALL_DIMENSIONS:
        out = out.join(spark.table(wh.catalog_table(spec.table)), spec.surrogate_key, "left")
    return out.select("Date_ID", "Branch_ID", "BranchName", "Dealer_ID", "Dealer_name", "Model_ID", "model_category",
                      "Revenue", "Units_Sold", "RevPerUnit")


def silver_sql_after_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Silver stored by one load per mark and one past the last, which runs twice, read by SQL over
    its path."""
    wh = _warehouse(spark, "silver-sql")
    wh.load_staging(_feed(spark, folder))
    marks = [r[0] for r in _marks(spark, folder).select("last_load").distinct().orderBy("last_load").collect()]
    newest = wh.loaded_files().agg(F.max("max_date_id")).first()[0]
    bounds = [None, *marks, *([newest] if newest is not None and (not marks or newest > marks[-1]) else [])]
    windows = [BatchWindow(lo, hi) for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]
    for window in [*windows, *windows[-1:]]:
        wh.load_window(window, dimensions=(), fact=False, publish=False)
    return wh.sql_on_path("silver") if wh.store.exists("silver") else wh.silver()


def _backfilled(spark: SparkSession, folder: str, purpose: str) -> tuple[Warehouse, int]:
    """A warehouse whose newest mark's window was loaded again with the files that landed since, and
    its version before that. With no marks it stays empty."""
    feed, mark = _feed(spark, folder), high_water_mark_read(spark, folder).first()
    wh = _warehouse(spark, purpose)
    before = wh.store.version()
    if mark is not None and mark["last_load"] is not None:
        lo, hi = mark_ops.two_newest_marks(_marks(spark, folder))
        wh.load_staging(feed.where(F.col("file_time") <= _wall_clock(mark["set_at"])))
        wh.load_window(BatchWindow(None, hi), publish=False)
        before = wh.store.version()
        wh.load_staging(feed)
        wh.backfill(lo, hi)
    return wh, before


def backfill_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after the newest mark's window is loaded again with the files that landed since."""
    wh, _ = _backfilled(spark, folder, "backfill-fact")
    return through_dimensions(wh.fact(), wh.dimensions())


def backfill_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Figures per date and branch that the same backfill changed, as published before and after."""
    wh, before = _backfilled(spark, folder, "restatement")
    earlier = wh.store.read_version("factsales", before, schema_of(FACT_DDL))
    return reports.restated_figures(earlier, wh.fact(), wh.dimension(DATE), wh.dimension(BRANCH))


def withdraw_sales_file(spark: SparkSession, folder: str) -> DataFrame:
    """The fact of two loads after the file that landed last is taken out of every layer."""
    wh, _ = two_loads(spark, folder, "withdraw")
    last = wh.loaded_files().agg(F.max(F.struct("file_time", "source_file"))).first()[0]
    if last is not None:
        wh.withdraw_file(last["source_file"])
    return through_dimensions(wh.fact(), wh.dimensions())


def warehouse_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Load in two steps, repeat the last, and delete what that left behind."""
    wh, _ = two_loads(spark, folder, "cleanup")
    wh.load_staging(_feed(spark, folder))
    m = mark_ops.current_mark(_marks(spark, folder))
    hi = wh.loaded_files().agg(F.max("max_date_id")).first()[0]
    if hi is not None and (m is None or hi > m):
        wh.load_window(BatchWindow(m, hi), "upsert")
    return wh.clean_up()


# ------------------------------------------------------------------ whole refreshes
def warehouse_schema_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Create the schemas and typed tables (twice: the second run changes nothing) and list
    their columns from the catalog."""
    wh = _warehouse(spark, "schema-setup")
    wh.setup()
    wh.setup()
    rows = []
    for table in ["staging", "state", "silver", "dim_model", "dim_branch", "dim_dealer",
                  "dim_date", "factsales"]:
        for pos, col in enumerate(spark.catalog.listColumns(wh.catalog_table(table)), start=1):
            rows.append((table, pos, col.name, col.dataType))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Two refreshes from nothing with the same landed files; the second changes nothing
    and its report is returned."""
    wh = _warehouse(spark, "refresh")
    wh.seed_marks(_marks(spark, folder))
    wh.refresh(_feed(spark, folder))
    return wh.refresh(_feed(spark, folder))


def warehouse_refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """A refresh that stops after the dimensions, then a full retry; the fact seen through
    its dimensions."""
    wh = _warehouse(spark, "refresh-restart")
    wh.seed_marks(_marks(spark, folder))
    try:
        wh.refresh(_feed(spark, folder), stop_after="dimensions")
    except RefreshStopped:
        pass
    wh.refresh(_feed(spark, folder))
    return through_dimensions(wh.fact(), wh.dimensions())


def warehouse_full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Load incrementally in two windows, then rebuild all gold tables in full mode."""
    wh, _ = two_loads(spark, folder, "full-rebuild")
    wh.full_rebuild()
    return through_dimensions(wh.fact(), wh.dimensions())


def warehouse_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    wh = first_load(spark, folder, "reconciliation")
    return reports.layer_totals({"staging": wh.staging(), "silver": wh.silver(),
                                 "factsales": wh.fact()})


# ------------------------------------------------------------------- silver reports
def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_month(silver_rows(spark, folder))


def top_dealers_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_dealers_per_branch(silver_rows(spark, folder))


def model_category_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.model_category_share(silver_rows(spark, folder))


def branch_revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.branch_revenue_by_year(silver_rows(spark, folder))


def rev_per_unit_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rev_per_unit_by_model(silver_rows(spark, folder))


def dealer_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dealer_activity_span(silver_rows(spark, folder))


def hot_branch_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hot_branch_share(silver_rows(spark, folder))


def duplicate_grain_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_grain_report(silver_rows(spark, folder))


def sales_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    columns = [*GRAIN, "Revenue", "Units_Sold", "RevPerUnit", "source_file", "line_no"]
    return latest_per_key(silver_rows(spark, folder), GRAIN,
                          ["file_time", "source_file", "line_no"], columns)


def branch_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every name a branch has had, with the dates between which it was valid."""
    return name_history(silver_rows(spark, folder), BRANCH)


def sales_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every new or revised sale that the landed files bring, with its earlier values."""
    return sale_changes(silver_rows(spark, folder))


def suspicious_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose revenue per unit is less than half or more than twice their model's median."""
    return reports.far_from_usual(silver_rows(spark, folder))


def dimension_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return dims_ops.attribute_conflicts(silver_rows(spark, folder), {DIMENSION_NAMES[s]: s for s in (BRANCH, DEALER)})


def approx_distinct_dealers_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_dealers_by_branch(silver_rows(spark, folder))


def approx_rev_per_unit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_rev_per_unit_quantiles(silver_rows(spark, folder))


def approx_top_models_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_models_by_units(silver_rows(spark, folder))


def empty_marks(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STATE_DDL)


def warehouse_load_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Members per dimension after one load of everything and after two loads split at the
    mark, and how many business keys both hold: equal numbers prove the incremental path
    neither loses nor duplicates members."""
    one = first_load(spark, folder, "agreement-one", fact=False)
    two, _ = two_loads(spark, folder, "agreement-two", fact=False)
    frames = []
    for spec in ALL_DIMENSIONS:
        a = one.dimension(spec).select(spec.business_key)
        b = two.dimension(spec).select(spec.business_key)
        counts = (a.select(F.lit(1).alias("in_one"), spec.business_key)
                  .join(b.select(F.lit(1).alias("in_two"), spec.business_key),
                        spec.business_key, "full_outer")
                  .agg(F.count("in_one").alias("one_load"), F.count("in_two").alias("two_loads"),
                       F.count(F.when(F.col("in_one").isNotNull() & F.col("in_two").isNotNull(),
                                      F.lit(1))).alias("shared")))
        frames.append(counts.select(F.lit(DIMENSION_NAMES[spec]).alias("dimension"),
                                    "one_load", "two_loads", "shared"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
