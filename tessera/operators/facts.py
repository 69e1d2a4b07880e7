"""The sales fact: three measures and one surrogate key per dimension.

Each silver row becomes one fact row; a business key with no member (a null key) gives a null
surrogate key and the row stays. The date dimension is broadcast: well-formed Date_IDs are
``DT`` plus five digits, so it can never exceed 100,000 rows. The other dimensions grow with the
data, so their join strategy is left to adaptive execution, which broadcasts them only when
their measured size is under the broadcast threshold and otherwise sort-merges, splitting a
skewed key's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.dimensions import DATE, DimensionSpec
from tessera.operators.schemas import FACT_COLUMNS

MEASURES = ["Revenue", "Units_Sold", "RevPerUnit"]
FACT_KEYS = ["dim_model_key", "dim_branch_key", "dim_dealer_key", "dim_date_key"]
GRAIN = ["Branch_ID", "Dealer_ID", "Model_ID", "Date_ID"]


def look_up_keys(rows: DataFrame, dims: dict[DimensionSpec, DataFrame]) -> DataFrame:
    """``rows`` with one surrogate-key column added per dimension (left joins)."""
    out = rows
    for spec, dim in dims.items():
        lookup = dim.select(spec.business_key, spec.surrogate_key)
        if spec == DATE:
            lookup = F.broadcast(lookup)
        out = out.join(lookup, spec.business_key, "left")
    return out


def build_fact(silver: DataFrame, dims: dict[DimensionSpec, DataFrame],
               keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """One fact row per silver row; columns of ``silver`` named in ``keep`` stay with it."""
    return look_up_keys(silver, dims).select(*FACT_COLUMNS, *keep)


def through_dimensions(fact: DataFrame, dims: dict[DimensionSpec, DataFrame]) -> DataFrame:
    """The fact with business keys looked up back from its surrogate keys."""
    out = fact
    for spec, dim in dims.items():
        lookup = dim.select(spec.surrogate_key, spec.business_key)
        if spec == DATE:
            lookup = F.broadcast(lookup)
        out = out.join(lookup, spec.surrogate_key, "left")
    return out.select(*GRAIN, *MEASURES)
