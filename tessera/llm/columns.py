"""Keep a table's own columns out of the way of those that an operator adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The columns of a document table that operators read or change.
DOCUMENT = ("doc_id", "source", "text", "n_chars")


def set_aside(rows: DataFrame, used: tuple[str, ...] = DOCUMENT) -> tuple[DataFrame, list[Column]]:
    """``rows`` with every column but the ``used`` ones under a name that no operator uses, and the
    columns that select all of them under their own names again, in their order."""
    names = {c: c if c in used else f"kept_{i}" for i, c in enumerate(rows.columns)}
    return (rows.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()]),
            [F.col(name).alias(c) for c, name in names.items()])
