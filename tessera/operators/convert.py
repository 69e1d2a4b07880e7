"""Registry-driven conversion of headerless CSV part files to typed rows and JSON Lines.

Input lines carry ``dataset`` (the folder), ``file_name``, ``line_no`` and the raw ``line``.
Only files named ``part-*`` are data. A trailing carriage return is dropped, fields are split
at commas outside double quotes (doubled quotes inside a quoted field are one quote), and an
empty field is null; ``NA`` and spaces stay text.

The registry names each dataset's columns by position. Declared types map to Spark types:
``integer`` -> bigint, ``float`` -> double, ``timestamp`` -> timestamp_ntz from
``yyyy-MM-dd HH:mm:ss[.fraction]``, anything else (``string``, blank) -> string. A line is
converted when its field count equals the registry's and every non-null value parses; otherwise
it is rejected with the reason ``field_count`` or ``type``.

The registry is metadata (a few rows per dataset), so it is brought to the driver to build
each dataset's column list; the lines themselves are only ever processed by Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.csv_fields import drop_trailing_cr, split_doubled_quote

# Declared registry type -> Spark type of the converted column.
DECLARED_TYPES = {"integer": "bigint", "float": "double", "timestamp": "timestamp_ntz"}
# Integer numeral: optional minus, digits.
INTEGER_NUMERAL = r"^-?[0-9]+\z"
# Decimal numeral: optional minus, digits with an optional fraction, or a bare fraction.
DECIMAL_NUMERAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Timestamp text: yyyy-MM-dd HH:mm:ss with an optional fraction.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
# JSON Lines keep null fields and every digit of a timestamp's fraction.
JSON_WRITING = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
JSON_READING = {"timestampNTZFormat": JSON_WRITING["timestampNTZFormat"]}
DATA_FILE_PREFIX = "part-"


@dataclass(frozen=True)
class RegistryColumn:
    position: int
    name: str
    declared: str | None

    @property
    def spark_type(self) -> str:
        return DECLARED_TYPES.get((self.declared or "").strip().lower(), "string")


def registry_entries(registry: DataFrame) -> DataFrame:
    """Per dataset: column names and declared types ordered by position (ties by name), and
    the number of entries."""
    ordered = F.sort_array(F.collect_list(F.struct("column_position", "column_name", "data_type")))
    return (registry.groupBy("dataset").agg(ordered.alias("e"))
            .select("dataset",
                    F.transform("e", lambda x: x["column_name"]).alias("column_names"),
                    F.transform("e", lambda x: x["data_type"]).alias("declared_types"),
                    F.size("e").cast("bigint").alias("columns")))


def registry_columns(registry: DataFrame) -> dict[str, list[RegistryColumn]]:
    """Each dataset's columns in position order, one per position: repeated entries count
    once, and when several names share a position the first by code point is used."""
    first = F.min(F.struct("column_name", "data_type"))
    rows = (registry.groupBy("dataset", "column_position").agg(first.alias("e"))
            .select("dataset", "column_position", "e.column_name", "e.data_type").collect())
    out: dict[str, list[RegistryColumn]] = {}
    for r in sorted(rows, key=lambda r: (r.dataset, r.column_position)):
        out.setdefault(r.dataset, []).append(
            RegistryColumn(int(r.column_position), r.column_name, r.data_type))
    return out


def registry_column_counts(registry: DataFrame) -> DataFrame:
    """Number of columns (distinct positions) per dataset."""
    return registry.groupBy("dataset").agg(
        F.count_distinct("column_position").alias("n"))


def once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with ``value`` as column ``name``, worked out once per row. As the output of a
    generator it is not copied into the expressions and filters that use it."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def part_lines(lines: DataFrame) -> DataFrame:
    """Lines of ``part-*`` files."""
    return lines.where(F.col("file_name").startswith(DATA_FILE_PREFIX))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines of ``part-*`` files, with ``fields`` split from the line minus a trailing CR."""
    return once(part_lines(lines), "fields",
                split_doubled_quote(drop_trailing_cr(F.col("line"))))


def typed_value(raw: Column, spark_type: str) -> Column:
    """``raw`` as ``spark_type``; null when it does not parse (or is null)."""
    if spark_type == "bigint":
        return F.when(raw.rlike(INTEGER_NUMERAL), raw).try_cast("bigint")
    if spark_type == "double":
        return F.when(raw.rlike(DECIMAL_NUMERAL), raw).try_cast("double")
    if spark_type == "timestamp_ntz":
        return F.when(raw.rlike(TIMESTAMP_TEXT), raw).try_cast("timestamp_ntz")
    return raw


def repeated_names(columns: list[RegistryColumn]) -> list[str]:
    """Column names that a dataset uses more than once, in any case; such rows cannot be read back."""
    names = [c.name.lower() for c in columns]
    return sorted({n for n in names if names.count(n) > 1})


def line_values(columns: list[RegistryColumn], types: dict[str, str] | None = None) -> tuple[Column, Column]:
    """A struct of a dataset's typed columns from ``fields``, and the reason why the line cannot be
    converted (null when it can). ``types`` overrides the Spark type per column name."""
    typed, bad = [], F.lit(False)
    for i, c in enumerate(columns):
        raw = F.get("fields", F.lit(i))
        value = typed_value(raw, (types or {}).get(c.name, c.spark_type))
        typed.append(value.alias(c.name))
        bad = bad | (raw.isNotNull() & value.isNull())
    fits = F.size("fields") == F.lit(len(columns))
    return F.struct(*typed), F.when(~fits, F.lit("field_count")).when(bad, F.lit("type"))


def parse_dataset(lines: DataFrame, columns: list[RegistryColumn],
                  types: dict[str, str] | None = None) -> DataFrame:
    """Typed columns of one dataset's data lines, plus ``reason`` (null when converted).

    ``types`` overrides the Spark type per column name (for inferred conversion).
    """
    values, reason = line_values(columns, types)
    parsed = once(data_lines(lines), "parsed", F.struct(values.alias("values"), reason.alias("reason")))
    kept = [c for c in ("line_id", "fields") if c in parsed.columns]
    return parsed.select("dataset", "file_name", "line_no", "line", *kept,
                         F.col("parsed.values").alias("_v"), F.col("parsed.reason").alias("reason"))


def converted(parsed: DataFrame, columns: list[RegistryColumn]) -> DataFrame:
    """Converted rows: the registry's columns in order, plus ``source_file``."""
    return (parsed.where(F.col("reason").isNull())
            .select(*[F.col("_v")[c.name].alias(c.name) for c in columns],
                    F.col("file_name").alias("source_file")))


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their place and reason, and their ``line_id`` where the input has one."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("dataset", "file_name", F.col("line_no").cast("int").alias("line_no"),
                    "reason", "line", *[c for c in ("line_id",) if c in parsed.columns]))


def json_schema_ddl(columns: list[RegistryColumn], types: dict[str, str] | None = None) -> str:
    cols = [f"`{c.name}` {(types or {}).get(c.name, c.spark_type)}" for c in columns]
    return ", ".join(cols + ["source_file string"])


def write_json_lines(rows: DataFrame, target: str) -> None:
    """JSON Lines with null fields written, one folder per source file."""
    (rows.write.mode("errorifexists").partitionBy("source_file").options(**JSON_WRITING).json(target))


def inferred_types(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registry column: bigint when every non-null value is an integer numeral that fits
    64 bits, else double when every one is a decimal numeral, else string (also when the
    column has no value). Only lines whose field count equals the registry's take part.

    The registry side of the join is one row per dataset (its column count), so it is
    broadcast; the lines are exploded into (dataset, position, value) and aggregated with
    partial aggregation before the shuffle.
    """
    counts = registry_column_counts(registry)
    rows = data_lines(lines).join(F.broadcast(counts), "dataset")
    cells = (rows.where(F.size("fields") == F.col("n"))
             .select("dataset", F.posexplode("fields").alias("pos", "v")))
    is_int = F.col("v").rlike(INTEGER_NUMERAL) & F.col("v").try_cast("bigint").isNotNull()
    is_dec = F.col("v").rlike(DECIMAL_NUMERAL)
    per = (cells.groupBy("dataset", (F.col("pos") + 1).alias("column_position"))
           .agg(F.count("v").alias("values"),
                F.bool_and(F.col("v").isNull() | is_int).alias("all_int"),
                F.bool_and(F.col("v").isNull() | is_dec).alias("all_dec")))
    kind = (F.when(F.coalesce(F.col("values"), F.lit(0)) == 0, F.lit("string"))
            .when(F.col("all_int"), F.lit("bigint"))
            .when(F.col("all_dec"), F.lit("double")).otherwise(F.lit("string")))
    present = part_lines(lines).select("dataset").distinct()
    first = F.min(F.struct("column_name", "data_type"))
    reg = (registry.groupBy("dataset", "column_position").agg(first.alias("e"))
           .select("dataset", "column_position", "e.column_name", "e.data_type")
           .join(present, "dataset", "left_semi"))
    return (reg.join(per, ["dataset", "column_position"], "left")
            .select("dataset", F.col("column_position").cast("int").alias("column_position"),
                    "column_name", F.col("data_type").alias("declared_type"),
                    kind.alias("inferred_type")))
