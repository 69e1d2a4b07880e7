"""Ranked word search with quadtrees over the grid of terms and documents.

Documents are indexed in blocks. A block's grid has a row per term and a column per document, and a
cell's value is what the term adds to the document's score before weighting. The grid is cut in four
again and again; empty quarters are left out, and each other one stores the greatest value inside,
as the difference from the quarter around it.

A query follows the rows of all its terms down the tree together. A range of documents can score at
most the weighted sum of its quarters' greatest values, so the most promising ranges are opened
first and all others are given up once enough documents score higher. The answer is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text_words import LETTERS, packed, texts_of, unpacked, words_of
from tessera.session import new_work_folder

#: A maximal run of letters and digits; everything beyond ASCII counts as a letter.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BLOCK_DOCUMENTS = 4096
_BLOCK_TERMS = 1_500_000
#: Ranges times terms that a search opens at once.
_AT_ONCE = 40_000
_QUERY_TERMS = 1_000_000
_INDEX = "ids binary, terms binary, holders binary, depth int, masks binary, drops binary"


def _spread(x: np.ndarray) -> np.ndarray:
    """The low 32 bits of each number, moved to the even places."""
    x = x.astype(np.uint64)
    for shift, keep in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(keep)
    return x


def _starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], sorted_values[1:] != sorted_values[:-1])))


def build_block(ids: np.ndarray, document: np.ndarray, code: np.ndarray, documents: int, terms: int) -> dict:
    """The index row of one block, given each word's document (a position in ``ids``) and term hash.
    ``documents`` and ``terms`` count the whole collection's."""
    length = np.bincount(document, minlength=len(ids))
    order = np.argsort(code, kind="stable")  # words come by document, so a term's documents stay in order
    code, document = code[order], document[order]
    new_term = np.concatenate(([True], code[1:] != code[:-1]))
    first = np.flatnonzero(new_term | np.concatenate(([True], document[1:] != document[:-1])))
    count = np.diff(np.append(first, len(code)))
    vocabulary, row, column = code[new_term], np.cumsum(new_term)[first] - 1, document[first]
    norm = 75 + 25 * length * documents // terms
    value = 1_000_000_000 * count // (1000 * count + 12 * norm[column])
    holders = np.bincount(row, minlength=len(vocabulary))
    # Frequent terms share quarters, and so do documents with the same most frequent term, which tend
    # to be of one language: ranges then differ in what they can score.
    by_holders = np.argsort(-holders, kind="stable")
    row = np.argsort(by_holders)[row]
    favourite = np.lexsort((row, -count, column))
    favourite = row[favourite[_starts(column[favourite])]]
    by_favourite = np.argsort(favourite, kind="stable")
    column = np.argsort(by_favourite)[column]
    depth = max(int(max(len(vocabulary), len(ids)) - 1).bit_length(), 1)
    quarter = (_spread(row) << np.uint64(1)) | _spread(column)
    order = np.argsort(quarter)
    quarter, best = quarter[order], value[order]
    levels = []
    for _ in range(depth):
        first = _starts(quarter >> np.uint64(2))
        above = np.maximum.reduceat(best, first)
        mask = np.bitwise_or.reduceat(np.left_shift(1, (quarter & np.uint64(3)).astype(np.int64)), first)
        levels.append((mask.astype(np.uint8), (np.repeat(above, np.diff(np.append(first, len(best)))) - best).astype("<u4")))
        quarter, best = quarter[first] >> np.uint64(2), above
    levels.reverse()
    return {"ids": packed(ids[by_favourite]), "terms": packed(vocabulary[by_holders]),
            "holders": packed(holders[by_holders].astype("<i4")), "depth": depth,
            "masks": packed(np.concatenate([m for m, _ in levels])),
            "drops": packed(np.concatenate([best.astype("<u4"), *[d for _, d in levels]]))}


def build_index(documents: DataFrame, folder: str) -> DataFrame:
    """Index ``doc_id`` and ``text`` of all ``documents`` into ``folder``; one row per block."""
    spark = documents.sparkSession
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = terms = 0
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                row = words_of(texts, LETTERS, hashed=False).row
                held, terms = held + len(_starts(row)) if len(row) else held, terms + len(row)
        yield pa.RecordBatch.from_arrays([pa.array([held]), pa.array([terms])], names=["documents", "terms"])

    counts = documents.select("text").mapInArrow(count, "documents long, terms long")
    n_documents, n_terms = counts.agg(F.sum("documents"), F.sum("terms")).first()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, document, code, held, size = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            row = build_block(np.concatenate(ids), np.concatenate(document), np.concatenate(code), n_documents, n_terms)
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                (k, pa.int32() if k == "depth" else pa.binary()) for k in row]))

        for batch in batches:
            own = np.asarray(batch.column("doc_id"))
            for texts in texts_of(batch.column("text")):
                words = words_of(texts, LETTERS)
                used = _starts(words.row) if len(words.row) else words.row  # texts without terms have no column
                ids.append(own[texts.first_row + words.row[used]])
                document.append(held + np.repeat(np.arange(len(used)), np.diff(np.append(used, len(words.row)))))
                code.append(words.code)
                held, size = held + len(used), size + len(words.code)
                if held >= _BLOCK_DOCUMENTS or size >= _BLOCK_TERMS:
                    yield block()
                    ids, document, code, held, size = [], [], [], 0, 0
        if held:
            yield block()

    documents.mapInArrow(index, _INDEX).write.option("compression", "none").parquet(folder)
    return spark.read.schema(_INDEX).parquet(folder)


class Block:
    """A block of the index, ready to be searched."""

    def __init__(self, row: dict):
        self.ids = unpacked(row["ids"], np.int64)
        self.terms = unpacked(row["terms"], np.uint64)
        self.by_code = np.argsort(self.terms)
        self.depth = row["depth"]
        masks, drops = unpacked(row["masks"], np.uint8), unpacked(row["drops"], "<u4")
        # A last, empty quarter on each level stands for all that are left out.
        best = drops[:1].astype(np.int64)
        self.best, self.inner = [np.append(best, 0).astype(float)], []
        at_mask, at_drop = 0, 1
        for _ in range(self.depth):
            inside = (masks[at_mask:at_mask + len(best), None] >> np.arange(4, dtype=np.uint8)) & 1
            at_mask += len(best)
            children = np.flatnonzero(inside)
            best = best[children // 4] - drops[at_drop:at_drop + len(children)]
            at_drop += len(children)
            inner = np.full(inside.size + 4, len(children), np.int32)
            inner[children] = np.arange(len(children))
            self.inner.append(inner)
            self.best.append(np.append(best, 0).astype(float))

    def rows_of(self, codes: np.ndarray) -> np.ndarray:
        """Each term's row, or -1."""
        at = np.minimum(np.searchsorted(self.terms, codes, sorter=self.by_code), len(self.terms) - 1)
        return np.where(self.terms[self.by_code[at]] == codes, self.by_code[at], -1)

    def search(self, codes: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add the documents that may belong to the ``best`` for a query of these weighted terms."""
        rows = self.rows_of(codes)
        rows, weights = rows[rows >= 0], weights[rows >= 0]
        if not len(rows):
            return
        at_once, serial = max(_AT_ONCE // len(rows), 1), 0
        rounded_up = weights * (1 + 1e-12)  # sums of floats; no range may be given up for their rounding
        start = np.zeros((1, len(rows)), np.int32)
        bound = self.best[0][start] @ rounded_up
        queue = [(-bound[0], serial, 0, bound, np.zeros(1, np.int64), start)]
        while queue and -queue[0][0] >= best.least:
            _, _, level, bound, ranges, nodes = heapq.heappop(queue)
            if len(bound) > at_once:  # open the most promising, put back the others
                order = np.argpartition(-bound, at_once)
                rest, now = order[at_once:], order[:at_once]
                serial += 1
                heapq.heappush(queue, (-bound[rest].max(), serial, level, bound[rest], ranges[rest], nodes[rest]))
                ranges, nodes = ranges[now], nodes[now]
            # Each range falls into two halves, and each term's row leads to one quarter in either.
            left = 4 * nodes + (2 * ((rows >> (self.depth - level - 1)) & 1)).astype(np.int32)
            nodes = self.inner[level][np.concatenate((left, left + 1))]
            ranges = np.concatenate((2 * ranges, 2 * ranges + 1))
            bound = self.best[level + 1][nodes] @ rounded_up
            hopeful = bound >= best.least
            bound, ranges, nodes = bound[hopeful], ranges[hopeful], nodes[hopeful]
            if not len(bound):
                continue
            if level + 1 == self.depth:  # a range is now one document
                best.add(self.best[-1][nodes].astype(np.int64) @ weights, self.ids[ranges])
            else:
                serial += 1
                heapq.heappush(queue, (-bound.max(), serial, level + 1, bound, ranges, nodes))


@dataclass
class Best:
    """The ``k`` highest scores so far, equal ones by id; ``least`` is what a document needs to count."""

    k: int
    score: np.ndarray
    doc_id: np.ndarray
    least: int = 1

    def add(self, score: np.ndarray, doc_id: np.ndarray) -> None:
        score, doc_id = np.append(self.score, score), np.append(self.doc_id, doc_id)
        order = np.lexsort((doc_id, -score))[:self.k]
        self.score, self.doc_id = score[order], doc_id[order]
        if len(order) == self.k:
            self.least = int(self.score[-1])


def _weighted(items: list, index: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per item its distinct term hashes and their weights times their repeats."""
    codes = []
    for item in items:
        found = [words_of(texts, LETTERS).code for texts in texts_of(pa.array([item["text"]], pa.string()))]
        codes.append(np.unique(np.concatenate(found), return_counts=True))
    vocabulary = np.unique(np.concatenate([c for c, _ in codes]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            for row in batch.to_pylist():
                terms = unpacked(row["terms"], np.uint64)
                at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                known = vocabulary[at] == terms
                holders[at[known]] += unpacked(row["holders"], "<i4")[known]
                documents += len(unpacked(row["ids"], np.int64))
        met = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(met, -1)), pa.array(np.append(holders[met], documents))],
                                         names=["term", "n"])

    counts = (index.select("ids", "terms", "holders").mapInArrow(count, "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).collect())
    found = {r["term"]: r["n"] for r in counts}
    holders = np.array([found.get(i, 0) for i in range(len(vocabulary))])
    weight = np.floor(1000 * np.log((2 * found.get(-1, 0) + 2) / (2 * holders + 1))).astype(np.int64)
    return [(c, n * weight[np.searchsorted(vocabulary, c)]) for c, n in codes]


def search_index(index: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """For each row of ``items`` (``item_id``, ``text``) the ``k`` documents that score highest:
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, equal scores by ascending ``doc_id``.

    A term (letters and digits, A-Z as a-z) that few documents hold weighs more; a document scores by
    how often it has each term, against its length. Items are taken in groups of about a million
    terms, so any number of them can be asked; each group reads the index once. Documents that score
    0 are not listed, so items without a known term, empty or null ones give no rows. Equal rows of
    ``items`` count once. An id that several documents share can be listed several times. Other
    columns are ignored.
    """
    spark = index.sparkSession
    items = items.select(F.col("item_id").cast("long"), "text").where(F.col("text").rlike(TERM)).distinct()
    words = items.agg(F.sum(F.regexp_count("text", F.lit(TERM)))).first()[0] or 0
    groups = -(-words // _QUERY_TERMS)
    folder = new_work_folder(spark, "ranked")
    for group in range(groups):
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        if not asked:
            continue
        queries = _weighted(asked, index)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [Best(k, np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
            for batch in batches:
                for at in range(len(batch)):
                    block = Block(batch.slice(at, 1).to_pylist()[0])
                    for (codes, weights), own in zip(queries, best, strict=True):
                        block.search(codes, weights, own)
            number = np.repeat(np.arange(len(best)), [len(b.score) for b in best])
            if len(number):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number), pa.array(np.concatenate([b.doc_id for b in best])),
                     pa.array(np.concatenate([b.score for b in best]))], names=["number", "doc_id", "score"])

        found = index.drop("holders").mapInArrow(search, "number long, doc_id long, score long")
        rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "doc_id"))
        names = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(asked)], "number long, item_id long")
        (found.withColumn("rank", rank).where(F.col("rank") <= k).join(names, "number")
         .select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(folder))
    return spark.read.schema("item_id long, rank int, doc_id long, score long").parquet(folder) if groups else \
        spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
