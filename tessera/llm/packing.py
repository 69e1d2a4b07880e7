"""Pack documents into training sequences of equal length: concatenate all tokens, then cut.

The first pass tokenizes every text once and notes how many tokens stand before it in its
partition. Summing the partitions' totals in order gives every document its place in the whole
corpus's token stream. The second pass cuts the stream every ``length`` tokens; a document that
crosses a cut becomes one piece on each side. Only the last sequence can be short.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.session import new_work_folder

#: How texts are split before merging in byte-level vocabularies of this kind.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_OUTPUT_BYTES = 16_000_000


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizer.json`` file; merges rank by their ids."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # The file spells bytes as printable characters: those that print stand for themselves, the
    # others follow from code point 256 in order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _patient_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> list[int]:
    """The text's ids. The fast encoder gives up on white space of about a million characters in a
    row; such texts go to the slower one, which reads the same file and gives the same ids."""
    try:
        return load_encoding(path).encode(text, allowed_special="all")
    except ValueError:
        return _patient_tokenizer(path).encode(text, add_special_tokens=False).ids


def tokenize(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, ``tokens`` (little-endian unsigned 32-bit ids, ``end_id`` last), their number
    ``n``, the input partition ``part``, and ``before``, the tokens that precede it there."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        rows: list[tuple] = []
        held = 0

        def batch_of(rows):
            ids, tokens, n, at = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(tokens, pa.binary()), pa.array(n, pa.int64()),
                 pa.array([part] * len(ids), pa.int64()), pa.array(at, pa.int64())],
                names=["doc_id", "tokens", "n", "part", "before"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = token_ids(text.as_py() or "", tokenizer)
                tokens = np.array(ids, "<u4").tobytes() + end
                rows.append((doc_id.as_py(), tokens, len(ids) + 1, before))
                before += len(ids) + 1
                held += len(tokens)
                if held > _OUTPUT_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, tokens binary, n long, part long, before long")


def pack(documents: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` tokens, one row per piece:
    ``doc_id``, ``start`` (the document's tokens before the piece), ``length``, ``tokens``
    (little-endian unsigned 32-bit ids), ``doc_tokens``, ``sequence_id`` and ``offset`` there.

    ``tokenizer`` is the path of a ``tokenizer.json`` that every executor can open. ``end_id`` is
    appended to each document, so a null or empty text is one token. Repeated rows are packed
    again, each as a document of its own. Other columns are ignored, whatever their names; an
    empty table gives no pieces. Texts of any length are cut into as many pieces as they need.
    """
    spark = documents.sparkSession
    folder = new_work_folder(spark, "packing")
    tokenize(documents, tokenizer, end_id).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)
    # One row per input partition, so summing them in one task and broadcasting them is safe.
    totals = tokens.groupBy("part").agg(F.sum("n").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_start"))
    placed = (tokens.join(F.broadcast(parts), "part")
              .withColumn("begin", F.col("part_start") + F.col("before")))
    touched = F.expr(f"sequence(begin div {length}, (begin + n - 1) div {length})")
    pieces = placed.withColumn("sequence_id", F.explode(touched))
    start = F.greatest(F.col("sequence_id") * length - F.col("begin"), F.lit(0))
    stop = F.least((F.col("sequence_id") + 1) * length - F.col("begin"), F.col("n"))
    return (pieces.withColumns({"start": start, "stop": stop})
            .select("doc_id", "start", (F.col("stop") - F.col("start")).alias("length"),
                    F.expr("substring(tokens, cast(start * 4 + 1 as int), cast((stop - start) * 4 as int))").alias("tokens"),
                    F.col("n").alias("doc_tokens"), "sequence_id",
                    (F.col("begin") + F.col("start") - F.col("sequence_id") * length).alias("offset")))
