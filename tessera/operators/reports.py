"""Reports over silver sales and the star schema.

All are grouped aggregates that Spark pre-aggregates per task before shuffling, so a branch or
dealer holding a large share of the rows adds one partial row per task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.dimensions import BRANCH, MODEL, DimensionSpec
from tessera.operators.facts import GRAIN


def _sum_or_zero(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def sales_by_month(silver: DataFrame) -> DataFrame:
    return (silver.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
            .groupBy("Year", "Month")
            .agg(F.sum("Revenue").cast("bigint").alias("revenue"),
                 F.sum("Units_Sold").cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("sales"),
                 F.count_distinct("Dealer_ID").alias("dealers"),
                 F.count_distinct("Model_ID").alias("models")))


def top_dealers_per_branch(silver: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` dealers with the highest revenue per branch; ties to the smaller Dealer_ID.

    The ranking window runs over (branch, dealer) totals, one row per pair, never over sales.
    """
    totals = (silver.where(F.col("Branch_ID").isNotNull() & F.col("Dealer_ID").isNotNull())
              .groupBy("Branch_ID", "Dealer_ID").agg(_sum_or_zero("Revenue").alias("revenue")))
    w = Window.partitionBy("Branch_ID").orderBy(F.col("revenue").desc(), F.col("Dealer_ID").asc())
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("Branch_ID", F.col("rank").cast("int").alias("rank"), "Dealer_ID", "revenue"))


def model_category_share(silver: DataFrame) -> DataFrame:
    per = silver.groupBy("model_category").agg(_sum_or_zero("Revenue").alias("revenue"),
                                               _sum_or_zero("Units_Sold").alias("units"))
    total = F.sum("revenue").over(Window.partitionBy())  # over one row per category
    return per.withColumn("revenue_share",
                          F.when(total == 0, F.lit(None)).otherwise(F.col("revenue") / total)
                          .cast("double"))


def branch_revenue_by_year(silver: DataFrame) -> DataFrame:
    per = (silver.where(F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull())
           .groupBy("Branch_ID", "Year").agg(_sum_or_zero("Revenue").alias("revenue")))
    prev = per.select("Branch_ID", (F.col("Year") + 1).alias("Year"),
                      F.col("revenue").alias("prev_revenue"))
    out = per.join(prev, ["Branch_ID", "Year"], "left")
    growth = F.when(F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), F.lit(None)) \
        .otherwise(F.col("revenue") / F.col("prev_revenue") - 1)
    return out.select("Branch_ID", F.col("Year").cast("int").alias("Year"), "revenue",
                      "prev_revenue", growth.cast("double").alias("growth"))


def rev_per_unit_by_model(silver: DataFrame) -> DataFrame:
    both = F.col("Revenue").isNotNull() & F.col("Units_Sold").isNotNull()
    units = F.sum(F.when(both, F.col("Units_Sold")))
    revenue = F.sum(F.when(both, F.col("Revenue")))
    return (silver.where(F.col("Model_ID").isNotNull()).groupBy("Model_ID")
            .agg(F.avg("RevPerUnit").alias("avg_rev_per_unit"),
                 F.min("RevPerUnit").alias("min_rev_per_unit"),
                 F.max("RevPerUnit").alias("max_rev_per_unit"),
                 F.when((units == 0) | units.isNull(), F.lit(None))
                 .otherwise(revenue.cast("double") / units.cast("double"))
                 .alias("weighted_rev_per_unit")))


def dealer_activity_span(silver: DataFrame) -> DataFrame:
    return (silver.where(F.col("Dealer_ID").isNotNull()).groupBy("Dealer_ID")
            .agg(F.min("Date_ID").alias("first_date_id"), F.max("Date_ID").alias("last_date_id"),
                 F.count_distinct("Branch_ID").alias("branches"),
                 F.count(F.lit(1)).alias("sales")))


def hot_branch_share(silver: DataFrame) -> DataFrame:
    per = silver.groupBy("Branch_ID").agg(F.count(F.lit(1)).alias("sales"),
                                          _sum_or_zero("Revenue").alias("revenue"))
    total = F.sum("sales").over(Window.partitionBy())  # over one row per branch
    return per.select("Branch_ID", "sales", (F.col("sales") / total).cast("double")
                      .alias("row_share"), "revenue")


def duplicate_grain_report(silver: DataFrame) -> DataFrame:
    """Sales grains (null equal to null) that occur on more than one silver row."""
    return (silver.groupBy(*GRAIN)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("Revenue").alias("revenues"),
                 F.count_distinct("source_file").alias("files"))
            .where(F.col("row_count") > 1))


def star_revenue_by_category_branch(fact: DataFrame, dim_model: DataFrame,
                                    dim_branch: DataFrame) -> DataFrame:
    """Revenue and units by model category and branch, read through the star."""
    rows = (fact.where(F.col(MODEL.surrogate_key).isNotNull()
                       & F.col(BRANCH.surrogate_key).isNotNull())
            .join(dim_model.select(MODEL.surrogate_key, "model_category"), MODEL.surrogate_key)
            .join(dim_branch.select(BRANCH.surrogate_key, "Branch_ID", "BranchName"),
                  BRANCH.surrogate_key))
    return (rows.groupBy("model_category", "Branch_ID", "BranchName")
            .agg(F.sum("Revenue").cast("bigint").alias("revenue"),
                 F.sum("Units_Sold").cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("sales")))


def fact_key_coverage(fact: DataFrame, names: dict[DimensionSpec, str]) -> DataFrame:
    """Per dimension: fact rows, rows whose key is null, and their revenue. One scan."""
    aggs = [F.count(F.lit(1)).alias("fact_rows")]
    for spec, name in names.items():
        null_key = F.col(spec.surrogate_key).isNull()
        aggs.append(F.count(F.when(null_key, F.lit(1))).alias(f"n_{name}"))
        aggs.append(F.coalesce(F.sum(F.when(null_key, F.col("Revenue"))), F.lit(0))
                    .cast("bigint").alias(f"r_{name}"))
    wide = fact.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(f"n_{name}").alias("null_keys"),
                 F.col(f"r_{name}").alias("null_revenue")) for name in names.values()]))
    return (wide.select("fact_rows", stacked.alias("d"))
            .select("d.dimension", "fact_rows", "d.null_keys", "d.null_revenue"))


def layer_totals(layers: dict[str, DataFrame]) -> DataFrame:
    """Row count, revenue and null-revenue rows per layer, for reconciliation."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count"), _sum_or_zero("Revenue").alias("revenue"),
                     F.count(F.when(F.col("Revenue").isNull(), F.lit(1))).alias("null_revenue"))
              .select(F.lit(name).alias("layer"), "row_count", "revenue", "null_revenue")
              for name, df in layers.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out



def restated_figures(before: DataFrame, after: DataFrame, dates: DataFrame, branches: DataFrame) -> DataFrame:
    """Per Date_ID and Branch_ID whose revenue, units or number of sales differ between two versions
    of the fact: the figures of both. Each version's rows are added up first, so only one row per
    date and branch meets the dimensions."""
    figures = {"revenue": "Revenue", "units": "Units_Sold"}

    def sums(when: str) -> list[Column]:
        mine = F.col("when") == when
        return ([F.coalesce(F.sum(F.when(mine, F.col(c))), F.lit(0)).alias(f"{name}_{when}") for name, c in figures.items()]
                + [F.count_if(mine).alias(f"sales_{when}")])

    keys = ["dim_date_key", "dim_branch_key"]
    both = (before.select(*keys, *figures.values(), F.lit("before").alias("when"))
            .unionByName(after.select(*keys, *figures.values(), F.lit("after").alias("when"))))
    totals = both.groupBy(*keys).agg(*sums("before"), *sums("after"))
    changed = " or ".join(f"{name}_before <> {name}_after" for name in [*figures, "sales"])
    return (totals.where(changed).join(dates, "dim_date_key", "left").join(branches, "dim_branch_key", "left")
            .select("Date_ID", "Branch_ID", *[f"{name}_{when}" for name in [*figures, "sales"] for when in ("before", "after")]))


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and ``usual``, the smallest of its values that at least half of its rows do not exceed.

    A sketch first brackets the median within a thousandth of the key's rows, and only values inside
    the bracket are ranked, so a key that holds a large part of all rows never meets in one task.
    """
    bracket = rows.groupBy(key).agg(F.percentile_approx(value, [0.4995, 0.5005], 10000).alias("b"), F.count("*").alias("n"))
    near = rows.join(bracket, key).where(F.col(value) <= F.col("b")[1])
    # All values below the bracket count as one, which cannot be the median.
    below = F.col(value) < F.col("b")[0]
    counts = near.groupBy(key, F.when(~below, F.col(value)).alias("usual")).agg(F.count("*").alias("c"), F.first("n").alias("n"))
    upwards = Window.partitionBy(key).orderBy(F.col("usual").asc_nulls_first())
    reached = counts.withColumn("upto", F.sum("c").over(upwards)).where("usual is not null and 2 * upto >= n")
    return reached.groupBy(key).agg(F.min("usual").alias("usual"))


def far_from_usual(silver: DataFrame) -> DataFrame:
    """Rows whose revenue per unit is less than half or more than twice the median of their model,
    where that median is above 0."""
    rows = silver.where("Model_ID is not null and RevPerUnit is not null")
    usual = exact_medians(rows.select("Model_ID", "RevPerUnit"), "Model_ID", "RevPerUnit").where("usual > 0")
    return (rows.join(usual, "Model_ID").where("RevPerUnit < usual / 2 or RevPerUnit > usual * 2")
            .select("source_file", "line_no", "Model_ID", "Revenue", "Units_Sold", "RevPerUnit", "usual"))
