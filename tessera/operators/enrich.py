"""Bronze -> silver: the model category and the revenue per unit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.identifiers import (is_well_formed_date_id, model_category,
                                           revenue_per_unit)
from tessera.operators.schemas import SILVER_COLUMNS


def enrich(bronze: DataFrame) -> DataFrame:
    """Staging columns unchanged plus ``model_category`` and ``RevPerUnit``."""
    return (bronze.withColumns({
        "model_category": model_category(F.col("Model_ID")),
        "RevPerUnit": revenue_per_unit(F.col("Revenue"), F.col("Units_Sold")),
    }).select(*SILVER_COLUMNS))


def well_formed(staged: DataFrame) -> DataFrame:
    """Staged rows that a first load (no mark) extracts: those with a well-formed Date_ID."""
    return staged.where(is_well_formed_date_id(F.col("Date_ID")))
