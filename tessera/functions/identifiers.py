"""Business-key rules of the sales data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed date label: DT followed by exactly five digits. Fixed width makes text order
# equal time order, which the high-water mark relies on.
DATE_ID_PATTERN = r"^DT[0-9]{5}\z"


def is_well_formed_date_id(date_id: Column) -> Column:
    """True for a well-formed Date_ID, false for malformed or null ones."""
    return F.coalesce(date_id.rlike(DATE_ID_PATTERN), F.lit(False))


def date_number(date_id: Column) -> Column:
    """The digits of a well-formed Date_ID as a number, null for others. Spark finds the greatest number of
    a group by hashing, but sorts all rows to find the greatest text."""
    return F.when(is_well_formed_date_id(date_id), F.substring(date_id, 3, 5).cast("int"))


def date_label(number: Column) -> Column:
    """The Date_ID that ``date_number`` read ``number`` from."""
    return F.when(number.isNotNull(), F.format_string("DT%05d", number))


def model_category(model_id: Column) -> Column:
    """Text before the first hyphen: the whole ID without one, empty when it starts with one,
    null for null."""
    return F.substring_index(model_id, "-", 1)


def revenue_per_unit(revenue: Column, units: Column) -> Column:
    """Unrounded Revenue / Units_Sold as a double; null when either is null or units are 0."""
    return F.try_divide(revenue.cast("double"), units.cast("double"))
