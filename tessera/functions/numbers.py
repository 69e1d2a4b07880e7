"""Reading numbers that landed as text.

Rules: spaces around the value are ignored; an optional sign and digits give that number;
digits, a decimal point and more digits give the number truncated toward zero; null or blank
gives null. Anything else, or a value that does not fit the target type, is bad.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as landed: optional spaces, optional sign, digits, optionally a point and more
# digits, optional spaces. Group 1 is the whole part, which is the value truncated toward zero.
NUMBER_TEXT = r"^ *([+-]?[0-9]+)(?:\.[0-9]+)? *\z"


def parse_number(raw: Column, dtype: str) -> Column:
    """The value of ``raw`` as ``dtype`` (``bigint`` or ``int``), null when blank or bad.

    Most values are plain numerals, which read back as they were; only others need the regular
    expression, which both validates the text and extracts the whole part.
    """
    plain = raw.try_cast(dtype)
    whole = F.regexp_extract(raw, NUMBER_TEXT, 1)
    return F.coalesce(F.when(plain.cast("string") == raw, plain), F.when(whole != F.lit(""), whole).try_cast(dtype))


def is_blank(raw: Column) -> Column:
    return raw.isNull() | (F.trim(raw) == F.lit(""))


def is_bad_number(raw: Column, dtype: str, parsed: Column | None = None) -> Column:
    """True when ``raw`` is neither blank nor a number that fits ``dtype``."""
    value = parse_number(raw, dtype) if parsed is None else parsed
    return ~is_blank(raw) & value.isNull()
