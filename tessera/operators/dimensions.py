"""Type-1 dimensions with dense, stable surrogate keys.

A dimension has one member per non-null business key. When a key appears with several
attribute values, the value on the member's row with the greatest ``order_by`` wins; ties go to
the greatest value by code point, and null ranks below any text. Each task first keeps the
greatest ``order_by`` of every key and value, so a very hot key costs no more than one row per
value and task.

On a first load the members get keys 1..n in business-key order. Later loads upsert a batch:
members seen before take the batch's attributes and keep their key, new members get the next
keys in business-key order, and nothing is deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.identifiers import date_label, date_number
from tessera.operators.keys import assign_dense_keys


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is derived from silver rows."""

    table: str
    business_key: str
    attributes: tuple[str, ...]
    surrogate_key: str
    order_by: str = "Date_ID"

    @property
    def columns(self) -> list[str]:
        return [self.business_key, *self.attributes, self.surrogate_key]


MODEL = DimensionSpec("dim_model", "Model_ID", ("model_category",), "dim_model_key")
BRANCH = DimensionSpec("dim_branch", "Branch_ID", ("BranchName",), "dim_branch_key")
DEALER = DimensionSpec("dim_dealer", "Dealer_ID", ("Dealer_name",), "dim_dealer_key")
DATE = DimensionSpec("dim_date", "Date_ID", (), "dim_date_key")
ALL_DIMENSIONS = (MODEL, BRANCH, DEALER, DATE)
# Short names used in reports.
DIMENSION_NAMES = {MODEL: "model", BRANCH: "branch", DEALER: "dealer", DATE: "date"}


def members(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per non-null business key with its resolved attributes."""
    keyed = rows.where(F.col(spec.business_key).isNotNull())
    if not spec.attributes:
        return keyed.select(spec.business_key).distinct()
    # Date labels are compared as numbers; any other label stays a group of its own.
    at = F.col(spec.order_by)
    values = (keyed.groupBy(spec.business_key, *spec.attributes, F.when(date_number(at).isNull(), at).alias("_other"))
              .agg(F.max(date_number(at)).alias("_number")))
    latest = F.max(F.struct(F.coalesce("_other", date_label(F.col("_number"))), *[F.col(a) for a in spec.attributes]))
    return (values.groupBy(spec.business_key).agg(latest.alias("_m"))
            .select(spec.business_key, *[F.col(f"_m.{a}").alias(a) for a in spec.attributes]))


def build(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """First load: members of ``rows`` with keys 1..n in business-key order."""
    return assign_dense_keys(members(rows, spec), spec.business_key,
                             spec.surrogate_key).select(*spec.columns)


def upsert(existing: DataFrame, rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Type-1 upsert of the members of ``rows`` into ``existing``.

    One full outer join on the business key sorts members into kept, replaced and new;
    only the new ones go through key assignment, starting after the stored maximum key. The joined
    members are checkpointed, so that ``rows`` are read once.
    """
    bk, sk = spec.business_key, spec.surrogate_key
    batch = members(rows, spec).select(
        bk, *[F.col(a).alias(f"_b_{a}") for a in spec.attributes], F.lit(True).alias("_in_batch"))
    joined = existing.select(*spec.columns).join(batch, bk, "full_outer")
    attrs = [F.when(F.col("_in_batch"), F.col(f"_b_{a}")).otherwise(F.col(a)).alias(a)
             for a in spec.attributes]
    resolved = joined.select(bk, *attrs, F.col(sk)).checkpoint(eager=True)
    members_now, keyed, top = resolved.agg(F.count("*"), F.count(sk), F.max(sk)).first()
    if members_now == keyed:  # nobody is new
        return resolved.select(*spec.columns)
    fresh = assign_dense_keys(resolved.where(F.col(sk).isNull()).drop(sk), bk, sk, offset=top or 0,
                              count=members_now - keyed)
    return resolved.where(F.col(sk).isNotNull()).select(*spec.columns).unionByName(fresh.select(*spec.columns))


def new_members(existing: DataFrame, rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Business keys of ``rows`` that ``existing`` does not hold."""
    return (members(rows, spec).select(spec.business_key)
            .join(existing.select(spec.business_key), spec.business_key, "left_anti"))


def attribute_conflicts(rows: DataFrame, specs: dict[str, DimensionSpec]) -> DataFrame:
    """Business keys seen with more than one distinct non-null attribute value: the ``dimension``'s
    name in ``specs``, the number of values, and the one that the dimension keeps. Only for dimensions
    with one attribute.

    Each row is read once, for all dimensions. Equal names are put together before the keys are, so a
    key with many rows costs one row per name and task."""
    entries = [F.struct(F.lit(name).alias("dimension"), F.col(s.business_key).alias("business_key"),
                        F.col(s.attributes[0]).alias("name"), F.col(s.order_by).alias("at")) for name, s in specs.items()]
    names = (rows.select(F.inline(F.array(*entries))).where(F.col("business_key").isNotNull())
             .groupBy("dimension", "business_key", "name").agg(F.max("at").alias("at")))
    return (names.groupBy("dimension", "business_key")
            .agg(F.count("name").alias("names"), F.max(F.struct("at", "name"))["name"].alias("chosen")).where("names > 1"))


def upsert_keeping_latest(existing: DataFrame, rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Upsert where each member keeps the attributes of its greatest ``order_by`` over all
    loads, not just the newest load (late rows with old dates cannot override a newer name).

    ``existing`` carries the chosen row's ``order_by`` value in ``_order``; so does the result.
    New members get the next keys in business-key order.
    """
    (attr,) = spec.attributes
    bk, sk = spec.business_key, spec.surrogate_key
    columns = [bk, attr, sk, "_order"]
    batch = rows.where(F.col(bk).isNotNull()).select(
        bk, attr, F.lit(None).cast("bigint").alias(sk), F.col(spec.order_by).alias("_order"))
    merged = (existing.select(*columns).unionByName(batch).groupBy(bk)
              .agg(F.max(sk).alias(sk), F.max(F.struct("_order", attr)).alias("_best"))
              .select(bk, f"_best.{attr}", sk, "_best._order"))
    members, keyed, top = merged.agg(F.count("*"), F.count(sk), F.max(sk)).first()
    if members == keyed:  # as for most loads: nobody is new
        return merged
    fresh = assign_dense_keys(merged.where(F.col(sk).isNull()).drop(sk), bk, sk, offset=top or 0, count=members - keyed)
    return merged.where(F.col(sk).isNotNull()).unionByName(fresh.select(*columns))
