"""Converter runs: one dataset, or every dataset with a status per dataset.

Output layout below the target folder: ``dataset=<name>/source_file=<part file>/`` holds the
JSON Lines of that input file, and ``_rejects/dataset=<name>/`` the rejected lines with their
reason (Spark readers skip folders starting with ``_``, so rejects never mix with the data). Once
rejected lines were repaired, ``_repairs/`` holds the rejects that are left.

``convert_all`` parses all datasets in one projection, where each line takes the columns of its own
dataset and becomes JSON text with the built-in ``to_json`` (null fields kept). One job writes the
rows and one the rejects, partitioned by dataset and source file; row counts per dataset are
observed while writing. If a job fails, each dataset is converted by its own job into the same
folders, so one dataset's failure cannot stop the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators import convert as conv
from tessera.storage import TableStore, delete_folder

STATUS_DDL = "dataset string, status string, rows_written bigint, rows_rejected bigint, error string"
REJECT_DDL = "dataset string, file_name string, line_no int, reason string, line string, line_id long"


@dataclass
class DatasetResult:
    dataset: str
    status: str
    rows_written: int | None = None
    rows_rejected: int | None = None
    error: str | None = None


def dataset_folder(target: str, dataset: str) -> str:
    return f"{target.rstrip('/')}/dataset={dataset}"


def rejects_folder(target: str, dataset: str) -> str:
    return f"{target.rstrip('/')}/_rejects/dataset={dataset}"


def parse_together(lines: DataFrame, columns: dict[str, list[conv.RegistryColumn]], names: list[str],
                   types: dict[str, dict[str, str]]) -> DataFrame:
    """The data lines of all ``names`` in one projection: each line's ``reason`` (null when it can be
    converted) and its JSON text as ``value``, by the columns of its own dataset."""
    return parse_fields(conv.data_lines(lines.where(F.col("dataset").isin(names))), columns, names, types)


def parse_fields(rows: DataFrame, columns: dict[str, list[conv.RegistryColumn]], names: list[str],
                 types: dict[str, dict[str, str]], keep: tuple[str, ...] = ()) -> DataFrame:
    """As ``parse_together``, for lines of ``names`` whose ``fields`` are known already; ``keep`` names
    further columns that stay."""
    record, reason = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name in names:
        values, why = conv.line_values(columns[name], types.get(name))
        here = F.col("dataset") == F.lit(name)
        record = F.when(here, F.to_json(values, conv.JSON_WRITING)).otherwise(record)
        reason = F.when(here, why).otherwise(reason)
    rows = conv.once(rows, "parsed", F.struct(reason.alias("reason"), record.alias("value")))
    kept = [*keep, *(c for c in ("line_id",) if c in rows.columns)]
    return rows.select("dataset", "file_name", "line_no", "line", "fields", *kept, "parsed.reason", "parsed.value")


def _observed(names: list[str]) -> list:
    """A row count per dataset, for ``observe``."""
    return [F.count(F.when(F.col("dataset") == F.lit(n), F.lit(1))).alias(f"n{i}") for i, n in enumerate(names)]


def _write_rows_together(parsed: DataFrame, names: list[str], target: str) -> dict[str, int]:
    seen = Observation("written_all")
    rows = parsed.where(F.col("reason").isNull()).select("dataset", F.col("file_name").alias("source_file"), "value")
    (rows.observe(seen, *_observed(names)).write.mode("errorifexists")
     .partitionBy("dataset", "source_file").text(target.rstrip("/")))
    return {n: seen.get[f"n{i}"] for i, n in enumerate(names)}


def _write_rejects_together(parsed: DataFrame, names: list[str], target: str) -> dict[str, int]:
    seen = Observation("rejected_all")
    (conv.rejected(parsed).observe(seen, *_observed(names)).write.mode("errorifexists")
     .option("ignoreNullFields", "false").partitionBy("dataset").json(f"{target.rstrip('/')}/_rejects"))
    return {n: seen.get[f"n{i}"] for i, n in enumerate(names)}


def convert_dataset(lines: DataFrame, columns: list[conv.RegistryColumn], dataset: str,
                    target: str, types: dict[str, str] | None = None,
                    written: int | None = None) -> DatasetResult:
    """Convert one dataset's part files; rows written and rejected are counted while writing
    (``observe``), so no extra pass is needed. ``written``: the number of rows, if this run has written
    them already. If the rejects cannot be written, the rows of this run go too."""
    parsed = conv.parse_dataset(lines.where(F.col("dataset") == F.lit(dataset)), columns, types)
    written_obs, rejected_obs = Observation(f"written_{dataset}"), Observation(f"rejected_{dataset}")
    good = conv.converted(parsed, columns).observe(written_obs, F.count(F.lit(1)).alias("n"))
    bad = conv.rejected(parsed).drop("dataset").observe(rejected_obs, F.count(F.lit(1)).alias("n"))
    if written is None:
        conv.write_json_lines(good, dataset_folder(target, dataset))
        written = written_obs.get["n"]
    try:
        bad.write.mode("errorifexists").option("ignoreNullFields", "false").json(rejects_folder(target, dataset))
    except Exception:
        delete_folder(lines.sparkSession, dataset_folder(target, dataset))
        raise
    return DatasetResult(dataset, "converted", written, rejected_obs.get["n"])


def convert_all(spark: SparkSession, lines: DataFrame, registry: DataFrame, target: str,
                datasets: list[str] | None = None,
                types: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Convert every dataset (or the named ones); one failure does not stop the others.

    Returns one row per dataset named in the registry or the input: ``unknown_dataset`` when
    the registry lacks it, ``no_part_files`` when it has no ``part-*`` file, ``failed`` with
    the error when its conversion raised, else ``converted`` with row counts. A dataset that
    is not converted writes nothing.
    """
    columns = conv.registry_columns(registry)
    is_part = F.col("file_name").startswith(conv.DATA_FILE_PREFIX)
    present = {r[0]: r[1] for r in lines.groupBy("dataset").agg(F.bool_or(is_part)).collect()}
    with_files, seen = {name for name, has in present.items() if has}, set(present) | set(columns)
    names = sorted(seen) if not datasets else list(datasets)
    results = {}
    for name in names:
        if name not in columns:
            results[name] = DatasetResult(name, "unknown_dataset")
        elif name not in with_files:
            results[name] = DatasetResult(name, "no_part_files")
        elif repeated := conv.repeated_names(columns[name]):
            results[name] = DatasetResult(name, "failed", error=f"the registry repeats columns {', '.join(repeated)}")
    runnable = [n for n in names if n not in results]
    written: dict[str, int] = {}
    try:
        if runnable:
            parsed = parse_together(lines, columns, runnable, types or {})
            written = _write_rows_together(parsed, runnable, target)
            rejects = _write_rejects_together(parsed, runnable, target)
            results |= {n: DatasetResult(n, "converted", written[n], rejects[n]) for n in runnable}
    except Exception:
        # Find and isolate the failing dataset: one job per dataset, into the same folders.
        for name in runnable:
            try:
                results[name] = convert_dataset(lines, columns[name], name, target,
                                                (types or {}).get(name), written.get(name))
            except Exception as exc:
                results[name] = DatasetResult(name, "failed", error=str(exc))
    results = [results[n] for n in names]
    rows = [(r.dataset, r.status, r.rows_written, r.rows_rejected, r.error) for r in results]
    return spark.createDataFrame(rows, STATUS_DDL)


def read_converted(spark: SparkSession, target: str, dataset: str,
                   columns: list[conv.RegistryColumn],
                   types: dict[str, str] | None = None) -> DataFrame:
    """The JSON Lines of one converted dataset, typed, with ``source_file``."""
    return spark.read.schema(conv.json_schema_ddl(columns, types)).options(**conv.JSON_READING).json(
        dataset_folder(target, dataset))


def repairs(spark: SparkSession, target: str) -> TableStore:
    """The tables that repairs of the output at ``target`` keep: ``rejects`` and ``repaired``."""
    return TableStore(spark, f"{target.rstrip('/')}/_repairs")


def stored_rejects(spark: SparkSession, target: str, store: TableStore) -> DataFrame:
    """The lines that are rejected now: those of the last repair in ``store``, else of the conversion."""
    if store.exists("rejects"):
        return store.read("rejects")
    return spark.read.schema(REJECT_DDL).json(f"{target.rstrip('/')}/_rejects")


def read_rejects(spark: SparkSession, target: str) -> DataFrame:
    """Rejected lines of every dataset, without those repaired since."""
    return stored_rejects(spark, target, repairs(spark, target)).select(
        "dataset", "file_name", "line_no", "reason", "line")
