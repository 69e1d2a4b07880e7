"""Dense surrogate keys that do not depend on partitioning.

A global ``row_number()`` would sort every member in one task. Instead the members are
range-partitioned by business key and sorted within each partition; a row's position inside
its partition comes from ``monotonically_increasing_id`` (partition index in the upper 31 bits,
row index in the lower 33). The partitioned rows are checkpointed so both passes see the same
partitions; only one count per partition reaches the driver, and each row's key is
``offset + rows in earlier partitions + position + 1``. Keys are 1..n in business-key order
whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33
#: So many members one task numbers sooner than several can agree on their numbers.
FEW_MEMBERS = 10_000


def assign_dense_keys(members: DataFrame, business_key: str, surrogate_key: str,
                      offset: int = 0, count: int | None = None) -> DataFrame:
    """``members`` (one row per non-null business key) with ``surrogate_key`` =
    offset + 1 .. offset + n in ascending business-key order. ``count``: n, where it is known; a few
    members are numbered by one task, without a checkpoint."""
    if count is not None and count <= FEW_MEMBERS:
        place = F.row_number().over(Window.orderBy(business_key)).cast("bigint")
        return members.withColumn(surrogate_key, place + F.lit(offset))
    ranged = (members.repartitionByRange(F.col(business_key).asc())
              .sortWithinPartitions(business_key)
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = (ranged.groupBy(F.shiftright("_pos", _ROW_BITS).alias("_pid"))
              .agg(F.count(F.lit(1)).alias("n")).collect())
    by_pid = {r["_pid"]: r["n"] for r in counts}
    starts, running = [], offset
    for pid in range(max(by_pid, default=-1) + 1):
        starts.append(running)
        running += by_pid.get(pid, 0)
    if not starts:
        return ranged.drop("_pos").withColumn(surrogate_key, F.lit(None).cast("bigint"))
    start = F.element_at(F.array(*[F.lit(s).cast("bigint") for s in starts]),
                         (F.shiftright("_pos", _ROW_BITS) + 1).cast("int"))
    position = F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return ranged.withColumn(surrogate_key, start + position + 1).drop("_pos")
