"""What changes over time: a member's names, and the values of a sale that is sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.dimensions import DimensionSpec
from tessera.operators.facts import GRAIN

_ORDER = ["file_time", "source_file", "line_no"]


def name_history(silver: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Every version of a member's name: the business key, the name, ``valid_from`` (a Date_ID) and
    ``valid_until``, which the version no longer includes; null for the current name.

    A member's name on a date is the greatest of that date's rows, without spaces at either end; rows
    without a name say nothing. A name that returns later is a version of its own. Only one row per
    member and date is compared with the one before, and there are at most 100,000 dates.
    """
    (attribute,) = spec.attributes
    key = spec.business_key
    named = silver.select(key, F.trim(attribute).alias(attribute), F.col(spec.order_by).alias("valid_from"))
    daily = (named.where(F.col(key).isNotNull() & (F.col(attribute) != ""))
             .groupBy(key, "valid_from").agg(F.max(attribute).alias(attribute)))
    by_date = Window.partitionBy(key).orderBy("valid_from")
    versions = (daily.withColumn("before", F.lag(attribute).over(by_date))
                .where(F.col("before").isNull() | (F.col("before") != F.col(attribute))))
    return versions.select(key, attribute, "valid_from", F.lead("valid_from").over(by_date).alias("valid_until"))


def sale_changes(silver: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per silver row that changes its sale, in landing order: ``change`` is ``new`` for a
    sale's first row and ``revised`` where revenue or units differ from the row before, whose values
    are ``old_revenue`` and ``old_units``. A sale is one branch, dealer, model and date, nulls being
    equal.

    ``known`` has the sales of earlier runs with their latest ``Revenue`` and ``Units_Sold``, one row
    each, as ``latest_per_key`` gives them. A run over newly landed files then reports only what
    they change, and running file by file gives the same changes as one run.
    """
    columns = [*GRAIN, "Revenue", "Units_Sold"]
    rows = silver.select(*_ORDER, *columns, F.lit(True).alias("landed"))
    if known is not None:
        rows = rows.unionByName(known.select(*columns, F.lit(False).alias("landed")), allowMissingColumns=True)
    earlier = Window.partitionBy(*GRAIN).orderBy("landed", *_ORDER)
    values = F.struct("Revenue", "Units_Sold")
    compared = rows.withColumn("old", F.lag(values).over(earlier)).where("landed")
    return compared.where(~F.col("old").eqNullSafe(values)).select(
        "source_file", "line_no", *GRAIN, F.when(F.col("old").isNull(), "new").otherwise("revised").alias("change"),
        "Revenue", "Units_Sold", F.col("old.Revenue").alias("old_revenue"), F.col("old.Units_Sold").alias("old_units"))
