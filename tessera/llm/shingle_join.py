"""Near-duplicate documents by an exact Jaccard join on word shingles, cut along a global order.

All shingles have one global order, that of their hashes, and the order is cut into fragments.
Sets that reach the threshold differ in few shingles, and with more fragments than that, at least
one fragment holds the same shingles in both. So documents become candidates by equal fragments.
A fragment that holds one shingle, or nothing but shingles of widely shared passages, makes no
candidates, unless a document has too few others: one passage in common would make fragments of
single shingles equal in documents that differ in all else. Inside a group of candidates the shingles they share are cut into fragments again; each fragment's overlaps are
counted separately, as a product of small 0/1 matrices, and summed per pair.

Documents with equal shingle sets are joined once, through one representative. A representative
that is linked to its group's first member is compared only with members that are not, so a
large group of close copies costs as much as its size, not its square. No pairs are written:
every comparison returns links that span what it found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.text_words import mix, sequence_code, shingle_sets
from tessera.session import new_work_folder

#: Members of a group that one task compares with as many others.
BLOCK = 512
#: Shared shingles in one fragment when overlaps are counted.
FRAGMENT = 4096
#: Tables of up to so many rows of two numbers are sent to every executor.
BROADCAST_ROWS = 2_000_000
#: A shingle is frequent if at least one in so many documents holds it. There are at most this many
#: times the shingles of an average document.
FREQUENT = 1000
#: Set sizes are classed so that sets of one class get equally many fragments.
_CLASSES = 2 ** np.arange(62)


def _linked(overlap, size_a, size_b, percent):
    """|A and B| / |A or B| >= percent / 100, in whole numbers."""
    return 100 * overlap >= percent * (size_a + size_b - overlap)


def _differences(total: int, percent: int) -> int:
    """Shingles in which two sets of ``total`` shingles together can differ and still be linked."""
    return total * (100 - percent) // (100 + percent)


def _frequent(documents: DataFrame, shingle: int) -> np.ndarray:
    """Sorted hashes of the frequent shingles, counted over all documents. A batch reports those
    that it holds at least twice and at half the rate looked for."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.zeros(0, np.uint64), *shingle_sets(batch.column("text"), shingle)]
            codes, n = np.unique(np.concatenate(sets), return_counts=True)
            often = n >= max(2, len(batch) // (2 * FREQUENT))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(codes[often].view(np.int64), 0)), pa.array(np.append(n[often], 0)),
                 pa.array([0] * often.sum() + [len(batch)], pa.int64())], names=["code", "n", "documents"])

    counted = documents.select("text").mapInArrow(count, "code long, n long, documents long")
    counted = counted.groupBy("code").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")).persist()
    least = max(5, (counted.agg(F.sum("documents")).first()[0] or 0) // FREQUENT)
    found = counted.where(F.col("n") >= least).select("code").toArrow().column("code").to_numpy()
    counted.unpersist()
    return np.sort(found.view(np.uint64))


def fragment_codes(codes: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """Hashes of a sorted set's first fragments, for every size class of a larger set that it could
    be linked with: one more than can differ. Of two linked sets, the one whose last hashed fragment
    comes first has an equal one among them, and the other set has hashed that too. Fragments of one
    shingle or of ``frequent`` ones alone are passed over; a set with too few others has all its
    fragments hashed.

    Where too few fragments are filled at all, which happens to few and small sets, the set's first
    shingles follow one by one: two linked sets have one of those in common, and if only one of the
    two has them, then the other one's fragments suffice.
    """
    n, found = len(codes), [np.zeros(0, np.uint64)]
    largest = 100 * n // percent
    if _differences(n + largest, percent) == 0:
        return found[0]  # only an equal set can be linked
    rare = (frequent[np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)] != codes
            if len(frequent) else np.ones(n, bool))
    low, high = np.searchsorted(_CLASSES, [n, largest], side="right")
    too_few = False
    for size_class in range(low, high + 1):
        top = int(_CLASSES[size_class]) - 1
        most = _differences(n + min(largest, top), percent)
        fragments = int(1.25 * _differences(2 * top, percent)) + 9
        place = ((codes >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        with np.errstate(over="ignore"):
            own = mix(np.add.reduceat(codes, first) + mix(place[first] + np.uint64(size_class << 40)))
        too_few |= len(own) <= most
        telling = own[np.logical_or.reduceat(rare, first) & (np.diff(first, append=n) > 1)]
        found.append(telling[:most + 1] if len(telling) > most else own)
    if too_few:
        found.append(mix(codes[:n - (percent * n + 99) // 100 + 1]))
    return np.concatenate(found)


def shingle_profiles(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a hash of the whole set, and hashes of its fragments."""
    frequent = _frequent(documents, shingle)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, wholes, fragments = [], [], []
            for codes in shingle_sets(batch.column("text"), shingle):
                sizes.append(len(codes))
                wholes.append(int(sequence_code(codes[None, :]).view(np.int64)[0]) if len(codes) else None)
                fragments.append(fragment_codes(codes, percent, frequent).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(wholes, pa.int64()),
                 pa.array(fragments, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "whole", "fragments"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        profile, "doc_id long, n_shingles long, whole long, fragments array<long>")


def _sent_if_small(rows: DataFrame) -> DataFrame:
    """``rows``, a stored table of two numbers a row, marked for broadcast if it is small."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _remove(spark: SparkSession, table: str) -> None:
    """Free the space of a table that this run wrote."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _spanning(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric 0/1 matrix the first row that links lead to, itself included."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(axis=1, initial=len(linked)))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Shingles that each two sets share: counted per fragment of the order, then summed."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    codes, at, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[at] > 1  # a shingle of one set alone adds to no overlap
    place = (np.cumsum(n > 1) - 1)[at[shared]]
    owner = owner[shared]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, FRAGMENT):
        a, b = np.searchsorted(place, [low, low + FRAGMENT])
        held, rows = np.unique(owner[a:b], return_inverse=True)
        fragment = np.zeros((len(held), FRAGMENT), np.float32)
        fragment[rows, place[a:b] - low] = 1
        total[np.ix_(held, held)] += fragment @ fragment.T
    return total.astype(np.int64)


def shingle_components(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (distinct runs of ``shingle`` words) and
    ``component_id``, the smallest ``doc_id`` reachable over links. Two documents are linked if
    their sets' Jaccard similarity is at least ``percent`` / 100.

    A-Z count as a-z and words end at white space. A text with fewer than ``shingle`` words has
    one shingle, its whole sequence. Null and empty texts, and texts of white space, have none and
    are linked with nothing. Other columns are ignored, whatever their names. An empty table gives
    an empty result.
    """
    spark = documents.sparkSession
    folder = new_work_folder(spark, "shingle-join")
    documents = documents.select("doc_id", "text")
    shingle_profiles(documents, shingle, percent).write.parquet(f"{folder}/fragments")
    with_fragments = spark.read.parquet(f"{folder}/fragments")
    with_fragments.drop("fragments").write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")

    same = ["n_shingles", "whole"]
    with_words = profiles.where("n_shingles > 0").select("doc_id", *same)
    first = with_words.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    (with_words.join(first, same).where("doc_id > first")
     .select(F.col("doc_id").alias("a"), F.col("first").alias("b")).write.parquet(f"{folder}/copies"))
    copies = spark.read.parquet(f"{folder}/copies")

    # Documents with an equal fragment, linked to the first of them; copies stay out.
    fragments = (with_fragments.join(_sent_if_small(copies), F.col("doc_id") == F.col("a"), "left_anti")
                 .select("doc_id", F.explode("fragments").alias("code")))
    # Stored, so that the join deals out both sides anew and can split a frequent fragment.
    (fragments.groupBy("code").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
     .select("code", "least").write.parquet(f"{folder}/shared"))
    shared = spark.read.parquet(f"{folder}/shared")
    candidates = (fragments.join(shared, "code").select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
                  .where("a > b").distinct())
    connected_components(candidates).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    _remove(spark, f"{folder}/fragments")  # the largest table, and nothing reads it from here on
    links = copies.unionByName(_links(documents, groups, shingle, percent, folder))
    found = connected_components(links)
    return (profiles.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _links(documents: DataFrame, groups: DataFrame, shingle: int, percent: int, folder: str) -> DataFrame:
    """Links ``a``, ``b`` that span all documents of a group whose sets reach the threshold."""
    spark = documents.sparkSession

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [s.view(np.int64) for s in shingle_sets(batch.column("text"), shingle)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("component"), pa.array(values, pa.list_(pa.int64()))],
                names=["doc_id", "component", "codes"])

    (documents.join(_sent_if_small(groups), F.col("doc_id") == F.col("node")).select("doc_id", "component", "text")
     .mapInArrow(sets, "doc_id long, component long, codes array<long>")
     .write.parquet(f"{folder}/sets"))
    members = spark.read.parquet(f"{folder}/sets")
    leaders = members.where("doc_id = component").select("component", F.col("codes").alias("lead"))
    overlap = F.size(F.array_intersect("codes", "lead"))
    near = _linked(overlap, F.size("codes"), F.size("lead"), percent)
    (members.join(leaders, "component").select("doc_id", "component", near.alias("near"), F.size("codes").alias("n"))
     .write.parquet(f"{folder}/near"))
    near = spark.read.parquet(f"{folder}/near")
    to_leader = near.where("near and doc_id > component").select(F.col("doc_id").alias("a"), F.col("component").alias("b"))

    # Only members that are not linked to the leader still need comparing, with all the others of
    # their size class. A set also joins the next class if it can be linked with a larger set there.
    classes = F.sequence(F.length(F.bin("n")), F.length(F.bin(F.expr(f"100L * n div {percent}"))))
    others = near.where("doc_id > component").select("doc_id", "component", "near", F.explode(classes).alias("class"))
    group = ["component", "class"]
    sizes = (others.groupBy(*group)
             .agg(F.ceil(F.count_if(~F.col("near")) / BLOCK).alias("far_blocks"),
                  F.ceil(F.count_if("near") / BLOCK).alias("near_blocks"), F.count("*").alias("members"))
             .where("far_blocks > 0 and members > 1"))
    blocks = F.when(F.col("near"), F.col("near_blocks")).otherwise(F.col("far_blocks"))
    block = F.pmod(F.xxhash64("doc_id"), blocks) + F.when(F.col("near"), F.col("far_blocks")).otherwise(0)
    placed = (others.join(sizes, group)
              .select("doc_id", *group, "far_blocks", (F.col("far_blocks") + F.col("near_blocks")).alias("blocks"),
                      block.alias("block")))
    partners = F.when(F.col("block") < F.col("far_blocks"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.sequence(F.lit(0), F.col("far_blocks") - 1))
    tasks = (placed.select("doc_id", *group, "block", F.explode(partners).alias("partner"))
             .select("doc_id", *group, F.least("block", "partner").alias("low"),
                     F.greatest("block", "partner").alias("high")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["doc_id"].to_numpy()
        codes = [np.asarray(c) for c in rows["codes"]]
        n = np.array([len(c) for c in codes])
        label = _spanning(_linked(_overlaps(codes), n[:, None], n[None, :], percent))
        linked = label != np.arange(len(ids))
        return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})

    compared = (tasks.join(members.select("doc_id", "codes"), "doc_id")
                .groupBy(*group, "low", "high").applyInPandas(compare, "a long, b long"))
    return to_leader.unionByName(compared)
