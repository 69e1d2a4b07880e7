"""Deal documents into shards of nearly equal bytes by a histogram sort.

Documents are ordered by a key made of a hash of the text and, below it, a hash of the id, so equal
texts stand together and no key holds many rows. The shards are ranges of that order. Their
boundaries are found by counting: each round adds up the exact bytes in every cell of a grid over
the key, and only cells that still hold a boundary get a finer grid, until each boundary is within
the tolerance. Then the documents move once, to where they belong, and are written.

A document that alone makes up a noticeable part of a shard would spoil any boundary near it. There
are few of those (their sizes bound their number), so they are placed first, the largest on the
emptiest shard, and the ranges of the others fill up what is left.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import heapq
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_work_folder

#: Bits of the key that the id decides; equal texts differ only in these.
_ID_BITS = 24
_KEY_BITS = 63
#: Bits by which each round refines the grid.
_ROUND_BITS = 10
_LAST_KEY = 2 ** _KEY_BITS - 1
#: Bytes that a document costs besides its text.
ROW_BYTES = 16
_TASK_BYTES = 64_000_000


def _place_large(large: list[tuple[int, int]], shards: int, mean: float) -> tuple[dict[int, int], list[int]]:
    """Shard of each (key, size), and the bytes that each shard then holds. Equal texts stay together
    unless they fill half a shard."""
    parcels = []
    for _, same in groupby(sorted(large), key=lambda item: item[0] >> _ID_BITS):
        same = list(same)
        whole = sum(size for _, size in same) <= mean / 2
        parcels += [same] if whole else [[item] for item in same]
    loads = [(0, shard) for shard in range(shards)]
    shard_of = {}
    for parcel in sorted(parcels, key=lambda p: (-sum(size for _, size in p), p)):
        load, shard = heapq.heappop(loads)
        shard_of |= {key: shard for key, _ in parcel}
        heapq.heappush(loads, (load + sum(size for _, size in parcel), shard))
    return shard_of, [load for load, _ in sorted(loads, key=lambda entry: entry[1])]


def _boundaries(loads: list[int], rest: int) -> list[float]:
    """How many of the ``rest`` bytes lie before each shard but the first, when they level the loads."""
    level, filled = 0.0, 0
    for n, load in enumerate(sorted(loads), start=1):
        filled += load
        level = (rest + filled) / n
        if n == len(loads) or level <= sorted(loads)[n]:
            break
    bounds, before = [], 0.0
    for load in loads[:-1]:
        before += max(level - load, 0.0)
        bounds.append(before)
    return bounds


def find_splitters(sizes: DataFrame, targets: list[float], tolerance: float) -> list[int]:
    """For each of the ascending ``targets`` a key with that many bytes below it, to within
    ``tolerance`` or half a row. ``sizes`` has ``key`` and ``size``.

    Each round brings at most 1024 sums per open target to Spark's driver, whatever the table's size.
    """
    found: dict[int, int] = {}
    open_cells = {None: (0, list(range(len(targets))))}  # cell -> bytes below it, targets inside it
    for shift in range(_KEY_BITS - _ROUND_BITS, -_ROUND_BITS, -_ROUND_BITS):
        if not open_cells:
            break
        coarser, shift = shift + _ROUND_BITS, max(shift, 0)
        inside = sizes if None in open_cells else sizes.where(F.shiftright("key", coarser).isin(list(open_cells)))
        cells = sorted(inside.groupBy(F.shiftright("key", shift).alias("cell"))
                       .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect())
        finer = {}
        for parent, own in groupby(cells, key=lambda c: None if None in open_cells else c["cell"] >> (coarser - shift)):
            below, waiting = open_cells[parent]
            own = list(own)
            for i, cell in enumerate(own):
                above = below + cell["bytes"]
                while waiting and (targets[waiting[0]] < above or i == len(own) - 1):
                    target = waiting.pop(0)
                    down, up = targets[target] - below, above - targets[target]
                    if min(down, up) <= tolerance or cell["rows"] == 1 or shift == 0:
                        found[target] = min((cell["cell"] + (up < down)) << shift, _LAST_KEY)
                    else:
                        finer.setdefault(cell["cell"], (below, []))[1].append(target)
                below = above
        open_cells = finer
    return [found.get(i, _LAST_KEY) for i in range(len(targets))]


def shard_documents(documents: DataFrame, shards: int, folder: str, tolerance: float = 0.005) -> DataFrame:
    """Write ``documents`` to ``folder``, one subfolder per shard, and return what was written:
    ``document`` (all columns of the row), ``size`` (UTF-8 bytes of its ``text`` plus 16), ``shard``
    and ``slot`` (its place there, without gaps from 0).

    Shards differ from their mean by about ``tolerance``, or by half a document where documents are
    larger; a document above the mean has a shard to itself. Equal texts share a shard unless a
    boundary has to cut through them. A null text counts no bytes. Rows alike in id and text stay
    together. An empty table gives an empty result, and columns may have any names. The same rows
    and parameters give the same shards, however the rows are stored.
    """
    spark = documents.sparkSession
    same_text = F.shiftrightunsigned(F.xxhash64("text"), 1).bitwiseAND(F.lit(_LAST_KEY - (1 << _ID_BITS) + 1))
    own = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    keyed = documents.select(same_text.bitwiseOR(own).alias("key"), F.struct("*").alias("document"),
                             (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"))
    counted = new_work_folder(spark, "shard-sizes")
    keyed.select("key", "size").write.parquet(counted)
    sizes = spark.read.parquet(counted)
    total = sizes.agg(F.sum("size")).first()[0] or 0
    mean = total / shards
    # At most 100 documents a shard are this large.
    is_large = F.col("size") > F.lit(mean / 100)
    large = [(r["key"], r["bytes"]) for r in
             sizes.where(is_large).groupBy("key").agg(F.sum("size").alias("bytes")).collect()]
    shard_of, loads = _place_large(large, shards, mean)
    rest = total - sum(loads)
    splitters = find_splitters(sizes.where(~is_large), _boundaries(loads, rest), mean * tolerance)
    by_range = F.size(F.filter(F.array(*[F.lit(s) for s in splitters]).cast("array<long>"), lambda s: s <= F.col("key")))
    placed_large = spark.createDataFrame(list(shard_of.items()), "large_key long, large_shard int")
    dealt = (keyed.join(F.broadcast(placed_large), is_large & (F.col("key") == F.col("large_key")), "left")
             .withColumn("shard", F.coalesce("large_shard", by_range)))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // _TASK_BYTES)
    moved = (dealt.repartitionByRange(tasks, "shard", "key").sortWithinPartitions("shard", "key", "document.doc_id")
             .select("document", "size", F.monotonically_increasing_id().alias("at"), "shard"))
    moved.write.option("compression", "zstd").partitionBy("shard").parquet(folder)
    written = spark.read.schema(moved.schema).parquet(folder)
    # A row per writing task and shard: few, since each task wrote a range.
    task = F.shiftright("at", 33)
    runs = written.groupBy("shard", task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(F.col("shard").alias("of"), "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (written.join(F.broadcast(starts), (F.col("shard") == F.col("of")) & (task == F.col("task")))
            .select("document", "size", "shard", (F.col("at") + F.col("shift")).alias("slot")))
