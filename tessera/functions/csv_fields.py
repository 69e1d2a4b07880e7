"""Splitting one CSV line into fields with JVM regular expressions.

Two dialects occur. Retail part files quote a field with double quotes and write an inner quote
twice. Landed sales files quote with double quotes and put a backslash before an inner quote or
backslash. In both, a comma outside quotes ends a field, and a quoted field loses its quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match, each with the comma before it (the line gets a leading comma), so no
# match is empty: a quoted run with doubled inner quotes that ends the field, or else anything up
# to the next comma, kept as it is. Possessive runs keep long fields off the regex stack.
_DOUBLED_QUOTE_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
# The same with backslash escapes inside quotes.
_BACKSLASH_FIELD = r'(?s),("[^"\\]*+(?:\\.[^"\\]*+)*+"(?=,|\z)|[^,]*+)'


def _raw_fields(line: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(pattern), 1)


def _is_quoted(f: Column) -> Column:
    return (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')


def split_doubled_quote(line: Column) -> Column:
    """Fields of a retail line: quotes removed, doubled quotes made single; an empty field is null,
    quoted or not."""
    def clean(f: Column) -> Column:
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        value = F.when(_is_quoted(f), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)
        return F.nullif(value, F.lit(""))
    return F.transform(_raw_fields(line, _DOUBLED_QUOTE_FIELD), clean)


def split_backslash_escaped(line: Column) -> Column:
    """Fields of a landed sales line: quotes removed, backslash escapes resolved; an empty
    unquoted field is null and a quoted empty field is empty text."""
    def clean(f: Column) -> Column:
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        value = F.when(_is_quoted(f), F.regexp_replace(inner, r"\\(.)", "$1")).otherwise(f)
        return F.when(f == F.lit(""), F.lit(None).cast("string")).otherwise(value)
    return F.transform(_raw_fields(line, _BACKSLASH_FIELD), clean)


def drop_trailing_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")
