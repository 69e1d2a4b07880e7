"""Bring corrected versions of rejected lines into the converter's output.

A correction changes the field texts of rejected lines; the stored line stays as it came. Corrected
lines that now fit are written as JSON Lines and leave the rejects; the others stay rejected with
their reason. Both become visible with one commit below ``_repairs/``. Then the new files move into
the folders of their source files. A file moves once, so a repair that stopped half-way is finished
by the next one, and no line arrives twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.csv_fields import drop_trailing_cr, split_doubled_quote
from tessera.operators import convert as conv
from tessera.plans import converter
from tessera.storage import TableStore, delete_folder

REPAIRED_DDL = "dataset string, file_name string, line_no int, line string, fields array<string>, line_id long"


def _corrected_fields(columns: list[conv.RegistryColumn]) -> Column:
    typed = F.array(*[F.lit(c.spark_type != "string") for c in columns])

    def corrected(text: Column, i: Column) -> Column:
        rest = F.nullif(F.substring(text, F.lit(2), F.length(text)), F.lit(""))
        text = F.when((i == 0) & text.startswith("#"), rest).otherwise(text)
        return F.when(~(F.get(typed, i) & (text == "NA")), text)

    return F.transform(F.slice("fields", 1, len(columns)), corrected)


def usual_corrections(columns: dict[str, list[conv.RegistryColumn]]) -> Callable[[DataFrame], DataFrame]:
    """Corrections of the mistakes that part files usually hold: one ``#`` before the first field is
    dropped, so are fields beyond the dataset's columns, and ``NA`` in a number or timestamp column
    becomes null."""
    def correct(rejects: DataFrame) -> DataFrame:
        fields = F.col("fields")
        for dataset, cols in columns.items():
            fields = F.when(F.col("dataset") == F.lit(dataset), _corrected_fields(cols)).otherwise(fields)
        return rejects.withColumn("fields", fields)
    return correct


def repair_rejects(spark: SparkSession, target: str, columns: dict[str, list[conv.RegistryColumn]],
                   correct: Callable[[DataFrame], DataFrame],
                   types: dict[str, dict[str, str]] | None = None) -> int:
    """Apply ``correct`` to the rejected lines of the converted output at ``target``; returns how many
    lines now fit and joined the output.

    ``correct`` takes the rejects (``dataset``, ``file_name``, ``line_no``, ``reason``, ``line``,
    ``line_id`` and ``fields``, the split line) and returns the same rows with other ``fields``: by a
    rule, or by a join with corrections made by hand. ``types`` are those of the conversion. Repairing
    again with the same corrections changes nothing.
    """
    store = converter.repairs(spark, target)
    _move_into_place(spark, store, target)
    rejects = converter.stored_rejects(spark, target, store).where(F.col("dataset").isin(list(columns)))
    split = conv.once(rejects, "fields", split_doubled_quote(drop_trailing_cr(F.col("line"))))
    corrected = correct(split).withColumnRenamed("reason", "first_reason")
    parsed = converter.parse_fields(corrected, columns, list(columns), types or {}, keep=("first_reason",))
    checked_at = store.write(parsed, "checked", commit=False)
    checked = spark.read.parquet(checked_at)
    fitting = checked.where(F.col("reason").isNull())
    count = fitting.count()
    if count:
        number = str(store.version() + 1)
        arriving = store.new_location("arriving", number)
        (fitting.select("dataset", F.col("file_name").alias("source_file"), "value")
         .write.partitionBy("dataset", "source_file").text(arriving))
        left = checked.where(F.col("reason").isNotNull()).select(
            "dataset", "file_name", "line_no", F.col("first_reason").alias("reason"), "line", "line_id")
        store.commit([
            ("rejects", "all", store.write(left, "rejects", commit=False)),
            ("repaired", number, store.write(fitting.select(*_columns_of(REPAIRED_DDL)), "repaired", number, commit=False)),
            ("arriving", number, arriving)])
        _move_into_place(spark, store, target)
    delete_folder(spark, checked_at)
    return count


def _columns_of(ddl: str) -> list[str]:
    return [column.split()[0] for column in ddl.split(", ")]


def _move_into_place(spark: SparkSession, store: TableStore, target: str) -> None:
    """Move committed files of repaired lines into the folders of their source files."""
    numbers = store.part_names("arriving")
    if not numbers:
        return
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    for location in store.locations("arriving"):
        found = hadoop.Path(f"{location}/dataset=*/source_file=*/part-*")
        fs = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in fs.globStatus(found) or []:
            dataset, source_file, name = status.getPath().toString().rsplit("/", 3)[1:]
            folder = hadoop.Path(f"{target.rstrip('/')}/{dataset}/{source_file}")
            fs.mkdirs(folder)
            if not fs.rename(status.getPath(), hadoop.Path(folder, name)):
                raise OSError(f"cannot move {status.getPath()} to {folder}")
    store.commit([("arriving", number, None) for number in numbers])


def read_repaired(spark: SparkSession, target: str) -> DataFrame:
    """The lines that repairs brought into the output at ``target``, with their corrected ``fields``."""
    return converter.repairs(spark, target).read(
        "repaired", spark.createDataFrame([], REPAIRED_DDL).schema)
