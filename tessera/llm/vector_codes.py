"""Near-duplicate embeddings through binary codes of randomly rotated vectors.

A unit vector is turned by random rotations; the signs of its coordinates are its code, and a
stored factor corrects what the signs alone get wrong, so code and factor estimate an inner
product without bias. Vectors meet only where a stretch of their codes is equal, in one of
several tables. Within a table the estimates and their error bound decide which pairs can reach
the threshold, and only those are computed exactly.

Equal vectors are one node. A crowded stretch is dealt into blocks, and pairs of blocks are
compared apart. No pairs are written: each comparison returns link counts and spanning links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.session import new_work_folder

BLOCK = 1024
#: Standard deviations of the estimate's error beyond which a pair is ruled out.
BOUND = 4.5


def rotation(dimensions: int, number: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix; the same for equal arguments."""
    q, r = np.linalg.qr(np.random.default_rng([seed, number]).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def usable(column: str) -> str:
    """SQL condition: ``column`` is a vector with finite components that are not all zero."""
    return (f"{column} is not null and size({column}) > 0 and exists({column}, x -> x <> 0) and "
            f"forall({column}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def spanning_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest that the links ``a``-``b`` lead to, itself included."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
        if (label == before).all():
            return label


def link_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.99, seed: int = 0) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors with the same ``label`` and a
    cosine of at least ``threshold``), ``component_id`` (the smallest ``vec_id`` that links lead
    to) and ``kept`` (the two are equal).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. A pair at the threshold meets in a
    table with probability ``recall``, closer pairs more likely; no pair below the threshold is
    linked. The length of the codes follows the number of vectors. Vectors that are null, empty, zero or hold null or non-finite
    components, and those with a null label, have no links; vectors of different length never
    link. ``vec_id`` must be unique. Other columns are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = new_work_folder(spark, "vector-codes")
    vectors = vectors.select("vec_id", "embedding", "label")
    sound = vectors.where(f"label is not null and {usable('embedding')}")
    (sound.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    n = distinct.count()

    agree = 1 - math.acos(threshold) / math.pi
    bits = max(6, math.ceil(math.log2(max(n, 1) / 256)))
    tables = math.ceil(math.log(1 - recall) / math.log(1 - agree ** bits))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            ids, copies, labels = (batch.column(i).to_pylist() for i in ("first", "copies", "label"))
            by_length: dict[int, list[int]] = {}
            for i, size in enumerate(batch.column("embedding").value_lengths().to_pylist()):
                by_length.setdefault(size, []).append(i)
            for size, at in by_length.items():
                unit = np.array(batch.column("embedding").take(pa.array(at)).to_pylist(), np.float64)
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                signs = np.concatenate([unit @ rotation(size, k, seed) > 0 for k in range(-(-bits * tables // size))], axis=1)
                keys = np.stack([signs[:, t * bits:(t + 1) * bits] @ (1 << np.arange(bits)) for t in range(tables)], axis=1)
                for j, i in enumerate(at):
                    rows.append({"id": ids[i], "copies": copies[i], "label": labels[i], "size": size,
                                 "unit": unit[j].tobytes(), "keys": keys[j].tolist()})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("id", pa.int64()), ("copies", pa.int64()), ("label", pa.int64()), ("size", pa.int32()),
                 ("unit", pa.binary()), ("keys", pa.list_(pa.int64()))]))

    (distinct.select(F.col("first").cast("long").alias("first"), "copies", F.col("label").cast("long"), "embedding")
     .mapInArrow(encode, "id long, copies long, label long, size int, unit binary, keys array<long>")
     .write.parquet(f"{folder}/codes"))
    codes = spark.read.parquet(f"{folder}/codes")

    place = ["label", "size", "table", "key"]
    keyed = codes.select("id", "label", "size", F.posexplode("keys").alias("table", "key"))
    crowds = (keyed.groupBy(*place).agg(F.count("*").alias("n")).where("n > 1")
              .withColumn("blocks", F.ceil(F.col("n") / BLOCK)).drop("n"))
    tasks = (keyed.join(crowds, place).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
             .withColumn("partner", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("id", *place, "block", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        unit = np.stack([np.frombuffer(u) for u in rows["unit"]])
        keys, table = np.stack(rows["keys"].to_list()), int(rows["table"].iloc[0])
        block, size = rows["block"].to_numpy(), unit.shape[1]
        # The code of the first rotation: <signs, x> / factor estimates <vector, x> without bias.
        turned = unit @ rotation(size, 0, seed)
        signs = np.sign(turned).astype(np.float32)
        factor = np.abs(turned).sum(axis=1)
        estimate = (signs @ turned.T.astype(np.float32)) / factor[:, None]
        error = np.sqrt(np.maximum(size / factor ** 2 - 1, 0) / max(size - 1, 1))
        possible = np.triu(estimate + BOUND * error[:, None] >= threshold, 1)
        if rows["low"].iloc[0] != rows["high"].iloc[0]:
            possible &= block[:, None] != block[None, :]
        a, b = np.nonzero(possible)
        exact = np.concatenate([np.einsum("ij,ij->i", unit[a[i:i + 100_000]], unit[b[i:i + 100_000]])
                                for i in range(0, len(a), 100_000)] or [np.zeros(0)])
        a, b = a[exact >= threshold], b[exact >= threshold]
        new = np.ones(len(a), bool)
        for earlier in range(table):  # a pair counts in the first table where it meets
            new &= keys[a, earlier] != keys[b, earlier]
        a, b = a[new], b[new]
        copies, ids = rows["copies"].to_numpy(), rows["id"].to_numpy()
        links = (np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))).astype(np.int64)
        label = spanning_labels(a, b, len(ids))
        found = links > 0
        return pd.DataFrame({"id": ids[found], "links": links[found], "to": ids[label[found]]})

    compared = (tasks.join(codes.select("id", "copies", "unit", "keys"), "id")
                .groupBy(*place, "low", "high").applyInPandas(compare, "id long, links long, to long"))
    compared.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("to").alias("b")))
    nodes = (distinct.join(links.groupBy("id").agg(F.sum("links").alias("links")), F.col("first") == F.col("id"), "left")
             .join(groups, F.col("first") == F.col("node"), "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    known = sound.join(nodes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    others = vectors.where(f"not (label is not null and {usable('embedding')})").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.unionByName(others).withColumn("kept", F.expr("vec_id = component_id"))
