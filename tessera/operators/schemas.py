"""Column layouts of the warehouse tables, in declared order."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DataType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

_TYPES: dict[str, DataType] = {"string": StringType(), "int": IntegerType(),
                               "bigint": LongType(), "double": DoubleType(),
                               "boolean": BooleanType(), "timestamp_ntz": TimestampNTZType()}

STAGING_DDL = (
    "source_file string, line_no int, file_time timestamp_ntz, Branch_ID string, "
    "Dealer_ID string, Model_ID string, Revenue bigint, Units_Sold bigint, Date_ID string, "
    "Day int, Month int, Year int, BranchName string, Dealer_name string")
STATE_DDL = "last_load string, set_at timestamp_ntz"
SILVER_DDL = STAGING_DDL + ", model_category string, RevPerUnit double"
DIM_MODEL_DDL = "Model_ID string, model_category string, dim_model_key bigint"
DIM_BRANCH_DDL = "Branch_ID string, BranchName string, dim_branch_key bigint"
DIM_DEALER_DDL = "Dealer_ID string, Dealer_name string, dim_dealer_key bigint"
DIM_DATE_DDL = "Date_ID string, dim_date_key bigint"
FACT_DDL = ("Revenue bigint, Units_Sold bigint, RevPerUnit double, dim_model_key bigint, "
            "dim_branch_key bigint, dim_dealer_key bigint, dim_date_key bigint")
REJECT_DDL = "source_file string, line_no int, column_name string, raw_value string"
CONTENTS_DDL = "content string, landing string"
LOADED_FILES_DDL = ("source_file string, file_time timestamp_ntz, run_id string, lines bigint, "
                    "max_date_id string")

TABLE_DDL = {
    "staging": STAGING_DDL,
    "state": STATE_DDL,
    "silver": SILVER_DDL,
    "dim_model": DIM_MODEL_DDL,
    "dim_branch": DIM_BRANCH_DDL,
    "dim_dealer": DIM_DEALER_DDL,
    "dim_date": DIM_DATE_DDL,
    "factsales": FACT_DDL,
}


def schema_of(ddl: str) -> StructType:
    """StructType of a flat ``name type, ...`` list (usable before any session exists)."""
    fields = []
    for item in ddl.split(","):
        name, dtype = item.split()
        fields.append(StructField(name, _TYPES[dtype], True))
    return StructType(fields)


STAGING_COLUMNS = [f.name for f in schema_of(STAGING_DDL).fields]
SILVER_COLUMNS = [f.name for f in schema_of(SILVER_DDL).fields]
FACT_COLUMNS = [f.name for f in schema_of(FACT_DDL).fields]
