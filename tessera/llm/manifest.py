"""A hash tree over a dataset, so that one digest vouches for every row.

Each row is a leaf, rows of one group form a tree, and the groups' roots form a tree of their own
above them. Trees grow level by level: conditional aggregates spread the nodes of a run into one
column per place in the run. Hashing all these columns together gives the parent; leaving out a
node's own column gives its siblings, which are what a row needs to prove itself against the root.

Leaves are numbered by a distributed sort, and each level is an eighth of the one below, so no
group, however large, passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.keys import assign_dense_keys
from tessera.session import new_work_folder

#: Nodes that one parent vouches for.
FANOUT = 8
_PATH = "array<struct<left: string, right: string>>"


def digest_of(values: list[Column]) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and the value, or as
    a hyphen when null, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(slots: list[Column]) -> Column:
    return F.concat(F.lit(""), *[F.coalesce(s["digest"], F.lit("")) for s in slots])


class _Forest:
    """Trees built side by side. ``nodes`` has ``tree``, ``place`` (from 0 in its tree), ``width``
    (leaves of the tree) and ``node``, a struct with ``digest``."""

    def __init__(self, nodes: DataFrame, folder: str):
        spark = nodes.sparkSession
        self.levels: list[DataFrame] = []
        self.single = nodes.where("width = 1")
        self.roots = self.single.select("tree", F.col("node.digest").alias("root"), F.lit(0).alias("height"))
        widest = nodes.agg(F.max("width")).first()[0] or 0
        while widest > 1:
            slots = [F.max(F.when(F.col("place") % FANOUT == k, F.col("node"))).alias(f"slot{k}") for k in range(FANOUT)]
            runs = (nodes.where("width > 1")
                    .groupBy("tree", F.expr(f"place div {FANOUT}").alias("place"), F.ceil(F.col("width") / FANOUT).alias("width"))
                    .agg(*slots))
            runs.write.parquet(f"{folder}/{len(self.levels)}")
            runs = spark.read.parquet(f"{folder}/{len(self.levels)}")
            self.levels.append(runs)
            digest = F.sha2(_joined([F.col(f"slot{k}") for k in range(FANOUT)]), 256)
            nodes = runs.select("tree", "place", "width", F.struct(digest.alias("digest")).alias("node"))
            self.roots = self.roots.unionByName(nodes.where("width = 1").select(
                "tree", F.col("node.digest").alias("root"), F.lit(len(self.levels)).alias("height")))
            widest = -(-widest // FANOUT)

    def leaves(self, roots: DataFrame) -> DataFrame:
        """Every leaf's ``node``, ``tree``, ``root`` and ``path``: the digests left and right of it and of each
        node above it. ``roots`` has ``tree``, ``height``, ``root`` and the ``path`` above each root."""
        paths = None
        for height in range(len(self.levels), 0, -1):
            tops = roots.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "root", "path")
            paths = tops if paths is None else paths.select("tree", "place", "root", "path").unionByName(tops)
            slots = [F.col(f"slot{k}") for k in range(FANOUT)]
            children = F.array(*[F.struct(
                (F.col("place") * FANOUT + k).alias("place"), slots[k].alias("node"),
                _joined(slots[:k]).alias("left"), _joined(slots[k + 1:]).alias("right")) for k in range(FANOUT)])
            paths = (self.levels[height - 1].join(paths, ["tree", "place"])
                     .select("tree", "root", "path", F.explode(children).alias("child")).where("child.node is not null")
                     .select("tree", F.col("child.place").alias("place"), F.col("child.node").alias("node"), "root",
                             F.concat(F.array(F.struct("child.left", "child.right")), "path").alias("path")))
        alone = self.single.join(roots.select("tree", "root", "path"), "tree").select("tree", "place", "node", "root", "path")
        return alone if paths is None else paths.unionByName(alone)


def prove_rows(rows: DataFrame, columns: list[str], group: str, order: str,
               received: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``rows``: ``order`` (its id), ``leaf`` (digest of ``columns``), ``subroot``
    (root of its ``group``'s tree), ``root`` (of the whole dataset), ``proof`` (the sibling digests to
    its left and right on each level, from the leaf up), ``folded_root`` (the root that follows from
    the row as received and its proof) and ``verified`` (whether it is ``root``).

    ``received`` gives columns of the rows as they are now, where they may differ from those that the
    manifest was made of. In a group, rows ascend by ``order``, null first, and rows that repeat an id
    by their leaf; groups ascend by name, null first. A group of one row has its leaf as root. Columns
    besides those named are ignored; an empty table gives an empty result.
    """
    spark = rows.sparkSession
    folder = new_work_folder(spark, "manifest")
    now = [(received or {}).get(c, F.col(c)) for c in columns]
    leaves = rows.select(F.struct(F.col(group).alias("group"), F.col(order).alias("id"),
                                  digest_of([F.col(c) for c in columns]).alias("digest")).alias("leaf"),
                         digest_of(now).alias("now"))
    numbered = assign_dense_keys(leaves, "leaf", "number")
    trees = (numbered.groupBy(F.col("leaf.group").alias("group"))
             .agg(F.min("number").alias("tree"), F.count("*").alias("width"))).checkpoint()
    nodes = numbered.join(trees, F.col("leaf.group").eqNullSafe(F.col("group"))).select(
        "tree", (F.col("number") - F.col("tree")).alias("place"), "width",
        F.struct("leaf.digest", "leaf.id", "now").alias("node"))
    groups = _Forest(nodes, f"{folder}/groups")
    # The groups' first numbers ascend like their names.
    subroots = assign_dense_keys(groups.roots, "tree", "number").select(
        F.lit(0).alias("tree"), (F.col("number") - 1).alias("place"), F.lit(trees.count()).cast("long").alias("width"),
        F.struct(F.col("root").alias("digest"), F.col("tree").alias("of"), "height").alias("node"))
    above = _Forest(subroots, f"{folder}/above")
    top = above.roots.withColumn("path", F.array().cast(_PATH))
    group_roots = above.leaves(top).select(F.col("node.of").alias("tree"), F.col("node.height").alias("height"),
                                           F.col("node.digest").alias("root"), "path", F.col("root").alias("whole"))
    whole = group_roots.agg(F.max("whole")).first()[0]
    proven = groups.leaves(group_roots.drop("whole"))
    folded = F.aggregate("path", F.col("node.now"), lambda own, side: F.sha2(F.concat(side["left"], own, side["right"]), 256))
    return proven.select(F.col("node.id").alias(order), F.col("node.digest").alias("leaf"), F.col("root").alias("subroot"),
                         F.lit(whole).cast("string").alias("root"), F.col("path").alias("proof"), folded.alias("folded_root")
                         ).withColumn("verified", F.col("folded_root") == F.col("root"))
