"""Named converter jobs over a folder holding ``retail_part_files.parquet`` (one row per line
of each input file) and ``retail_registry.parquet`` (the schema registry).

Conversions write JSON Lines into a fresh folder below the session's shared folder and return
what they wrote, read back. Reports over converted rows parse the lines without writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.csv_fields import drop_trailing_cr
from tessera.operators import convert as conv
from tessera.operators import retail_reports
from tessera.plans import converter, repair
from tessera.session import new_work_folder
from tessera.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "retail_part_files"), read_table(spark, folder, "retail_registry")


def _convert_one(dataset: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        lines, registry = _inputs(spark, folder)
        columns = conv.registry_columns(registry)[dataset]
        target = new_work_folder(spark, f"convert-{dataset}")
        converter.convert_dataset(lines, columns, dataset, target)
        return converter.read_converted(spark, target, dataset, columns)
    run.__name__ = f"convert_{dataset}"
    run.__doc__ = f"Convert the {dataset} part files to JSON Lines and read them back."
    return run


convert_departments = _convert_one("departments")
convert_categories = _convert_one("categories")
convert_products = _convert_one("products")
convert_customers = _convert_one("customers")
convert_orders = _convert_one("orders")
convert_order_items = _convert_one("order_items")


def _convert_everything(spark: SparkSession, folder: str) -> tuple[str, DataFrame, dict]:
    lines, registry = _inputs(spark, folder)
    target = new_work_folder(spark, "convert-all")
    status = converter.convert_all(spark, lines, registry, target)
    return target, status, conv.registry_columns(registry)


def retail_convert_all_status(spark: SparkSession, folder: str) -> DataFrame:
    _, status, _ = _convert_everything(spark, folder)
    return status.drop("error")


def retail_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    target, _, _ = _convert_everything(spark, folder)
    return converter.read_rejects(spark, target)


def retail_rejects_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Convert everything, repair the rejected lines by rule, and list every line that is now in the
    output with its field texts; ``repaired`` tells those that a correction brought in."""
    lines, _ = _inputs(spark, folder)
    target, status, columns = _convert_everything(spark, folder)
    repair.repair_rejects(spark, target, columns, repair.usual_corrections(columns))
    names = [r.dataset for r in status.where(F.col("status") == "converted").collect()]
    at_first = (converter.parse_together(lines, columns, names, {}).where(F.col("reason").isNull())
                .withColumn("repaired", F.lit(False)))
    later = repair.read_repaired(spark, target).withColumn("repaired", F.lit(True))
    listed = ["line_id", "dataset", F.col("file_name").alias("source_file"),
              F.col("line_no").cast("int").alias("line_no"), "fields", "repaired"]
    return at_first.select(*listed).unionByName(later.select(*listed))


def converted_rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, converted rows and rejected lines per part file, from the written output."""
    lines, _ = _inputs(spark, folder)
    target, status, columns = _convert_everything(spark, folder)
    per_file = (conv.part_lines(lines).where(F.col("dataset").isin(list(columns)))
                .groupBy("dataset", "file_name").agg(F.count(F.lit(1)).alias("lines")))
    written = None
    for row in status.where(F.col("status") == "converted").collect():
        out = (converter.read_converted(spark, target, row.dataset, columns[row.dataset])
               .groupBy(F.col("source_file").alias("file_name"))
               .agg(F.count(F.lit(1)).alias("rows_written"))
               .withColumn("dataset", F.lit(row.dataset)))
        written = out if written is None else written.unionByName(out)
    rejects = (converter.read_rejects(spark, target).groupBy("dataset", "file_name")
               .agg(F.count(F.lit(1)).alias("rows_rejected")))
    result = per_file
    if written is not None:
        result = result.join(written, ["dataset", "file_name"], "left")
    else:
        result = result.withColumn("rows_written", F.lit(None).cast("bigint"))
    result = result.join(rejects, ["dataset", "file_name"], "left")
    return result.select("dataset", "file_name", "lines",
                         F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"),
                         F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"))


def retail_registry_schema(spark: SparkSession, folder: str) -> DataFrame:
    _, registry = _inputs(spark, folder)
    return conv.registry_entries(registry)


def retail_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    lines, registry = _inputs(spark, folder)
    return conv.inferred_types(lines, registry)


def convert_dataset_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every registered dataset with types inferred from its values; one row per
    written JSON line: dataset, source file and the line itself."""
    lines, registry = _inputs(spark, folder)
    inferred = conv.inferred_types(lines, registry).collect()
    types: dict[str, dict[str, str]] = {}
    for r in inferred:
        types.setdefault(r.dataset, {})[r.column_name] = r.inferred_type
    target = new_work_folder(spark, "convert-inferred")
    converter.convert_all(spark, lines, registry, target, types=types)
    written = spark.read.text(target)
    return written.select("dataset", "source_file", F.col("value").alias("record"))


def _converted_rows(lines: DataFrame, columns: dict, dataset: str) -> DataFrame:
    parsed = conv.parse_dataset(lines.where(F.col("dataset") == F.lit(dataset)), columns[dataset])
    return conv.converted(parsed, columns[dataset])


def retail_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Referring values with no match in the dataset they point at."""
    lines, registry = _inputs(spark, folder)
    columns = conv.registry_columns(registry)
    rows = {d: _converted_rows(lines, columns, d) for d in
            ["categories", "departments", "customers", "orders", "order_items", "products"]
            if d in columns}
    relations = [
        ("categories", "category_department_id", "departments", "department_id"),
        ("orders", "order_customer_id", "customers", "customer_id"),
        ("order_items", "order_item_order_id", "orders", "order_id"),
        ("order_items", "order_item_product_id", "products", "product_id"),
    ]
    frames = []
    for src, col, dst, key in relations:
        if src not in rows or dst not in rows:
            continue
        values = rows[src].where(F.col(col).isNotNull()).select(F.col(col).cast("string").alias("value"))
        keys = rows[dst].where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("value")).distinct()
        frames.append(values.join(keys, "value", "left_anti").groupBy("value")
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(f"{src}.{col}").alias("relation"), "value", "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def retail_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines, _ = _inputs(spark, folder)
    data = (lines.where(F.col("file_name").startswith(conv.DATA_FILE_PREFIX))
            .select("dataset", "file_name", drop_trailing_cr(F.col("line")).alias("line")))
    return (data.groupBy("dataset", "line")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files"))
            .where(F.col("copies") > 1))


def retail_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: greatest status, item rows, quantity and subtotal totals. Identical rows
    (ignoring the source file) count once."""
    lines, registry = _inputs(spark, folder)
    columns = conv.registry_columns(registry)
    orders = _converted_rows(lines, columns, "orders").drop("source_file").distinct()
    items = _converted_rows(lines, columns, "order_items").drop("source_file").distinct()
    per_order = (orders.where(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(F.max("order_status").alias("order_status")))
    per_item = (items.where(F.col("order_item_order_id").isNotNull())
                .groupBy(F.col("order_item_order_id").alias("order_id"))
                .agg(F.count(F.lit(1)).alias("items"),
                     F.sum("order_item_quantity").alias("quantity"),
                     F.sum("order_item_subtotal").alias("total")))
    out = per_order.join(per_item, "order_id", "left")
    return out.select("order_id", "order_status",
                      F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                      F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
                      F.coalesce("total", F.lit(0.0)).cast("double").alias("total"))


def _distinct_rows(spark: SparkSession, folder: str, *datasets: str) -> dict[str, DataFrame]:
    """Converted rows of each dataset; rows equal in everything but their file count once."""
    lines, registry = _inputs(spark, folder)
    columns = conv.registry_columns(registry)
    return {d: _converted_rows(lines, columns, d).drop("source_file").distinct() for d in datasets}


def retail_department_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered items, quantity and amount per month, department and category."""
    return retail_reports.department_sales(**_distinct_rows(
        spark, folder, "order_items", "orders", "products", "categories", "departments"))


def retail_order_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON document per order with its customer and items inside, written and read back."""
    documents = retail_reports.order_documents(**_distinct_rows(
        spark, folder, "orders", "customers", "order_items", "products"))
    target = new_work_folder(spark, "order-documents")
    documents.write.options(**conv.JSON_WRITING).json(target)
    return spark.read.schema(documents.schema).options(**conv.JSON_READING).json(target)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that customers order together, with their lift."""
    return retail_reports.bought_together(_distinct_rows(spark, folder, "order_items")["order_items"])
