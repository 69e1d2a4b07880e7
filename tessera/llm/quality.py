"""A document quality classifier over learned subword vectors.

Words and runs of three and four bytes are hashed into a table of vectors. A document is the mean
of its vectors, and a softmax layer over that mean gives the classes' probabilities. Vectors and
layer are learned together by stochastic gradient descent, in numpy, on a bounded sample.

Scoring needs only one number per table entry, because the difference of the two classes' outputs
is linear in the mean vector. It runs where the documents are, over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_words import SPACED, Texts, packed, texts_of, unpacked, words_of

BUCKET_BITS = 18
_SHIFT = np.uint64(64 - BUCKET_BITS)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words, three-byte and four-byte runs: table entries, and where each row's begin."""
    words = words_of(texts, SPACED, lower=False)
    yield (words.code >> _SHIFT).astype(np.int64), words.per_row(len(texts))
    data = texts.data.astype(np.uint64)
    for size in (3, 4):
        if len(data) < size:
            continue
        run = np.full(len(data) - size + 1, size, np.uint64)
        for i in range(size):
            run = (run << np.uint64(8)) | data[i:len(data) - size + 1 + i]
        inside = np.ones(len(run), bool)
        for back in range(1, size):  # runs that would reach into the next row
            inside[np.clip(texts.offsets[1:-1] - back, 0, len(run) - 1)] = False
        with np.errstate(over="ignore"):
            entries = ((run * _MIX) >> _SHIFT).astype(np.int64)
        kept = np.concatenate(([0], np.cumsum(inside)))
        yield entries[inside], kept[np.minimum(texts.offsets, len(run))]


@dataclass(frozen=True)
class QualityModel:
    """``entry_scores``: what each table entry adds to class 1 over class 0; ``bias`` likewise."""

    entry_scores: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of class 1 for each text."""
        out = []
        for texts in texts_of(column):
            total, n = np.zeros(len(texts)), np.zeros(len(texts))
            for entries, bounds in _features(texts):
                sums = np.concatenate(([0.0], np.cumsum(self.entry_scores[entries], dtype=np.float64)))
                total += sums[bounds[1:]] - sums[bounds[:-1]]
                n += np.diff(bounds)
            out.append(1 / (1 + np.exp(-(total / np.maximum(n, 1) + self.bias))))
        return np.concatenate(out) if out else np.zeros(0)


def _counted(documents: DataFrame) -> DataFrame:
    """``label`` and the table entries of each text with how often they occur, compressed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, counts = [], []
            for texts in texts_of(batch.column("text")):
                parts = list(_features(texts))
                for i in range(len(texts)):
                    own = np.concatenate([e[b[i]:b[i + 1]] for e, b in parts])
                    found, n = np.unique(own, return_counts=True)
                    entries.append(packed(np.diff(found, prepend=0).astype("<i4")))
                    counts.append(packed(n.astype("<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(entries, pa.binary()), pa.array(counts, pa.binary())],
                names=["doc_id", "label", "entries", "counts"])

    return documents.mapInArrow(count, "doc_id long, label int, entries binary, counts binary")


def train_quality(documents: DataFrame, labels: DataFrame, sample: int = 5000, dimensions: int = 8,
                  passes: int = 6, rate: float = 8.0, seed: int = 0) -> QualityModel:
    """Learn from ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

    Training uses at most ``sample`` labelled documents, drawn by a seeded hash of ``doc_id``, so
    the work after reading does not grow with the corpus. Rows with a null label or no document
    are left out. Without any usable row the model scores every text 0.5.
    """
    chosen = (labels.where("label is not null and doc_id is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "label").limit(sample))
    # At most ``sample`` rows of two numbers, so they are sent to every executor.
    rows = _counted(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                    .join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text"))
    rows = sorted(rows.toArrow().to_pylist(), key=lambda r: (r["doc_id"], r["label"], r["entries"]))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dimensions, 1 / dimensions, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    output, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    steps, step = max(1, passes * len(rows)), 0
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            # Texts stay compressed until their turn comes, so the sample takes little memory.
            entries, counts, label = np.cumsum(unpacked(rows[i]["entries"], "<i4")), unpacked(rows[i]["counts"], "<i4"), rows[i]["label"]
            shares = (counts / max(counts.sum(), 1)).astype("<f4")
            mean = shares @ vectors[entries]
            raw = mean @ output + bias
            chance = np.exp(raw - raw.max())
            error = chance / chance.sum()
            error[label] -= 1
            now = rate * (1 - step / steps)
            back = output @ error
            output -= 0.1 * now * np.outer(mean, error)
            bias -= 0.01 * now * error
            vectors[entries] -= now * shares[:, None] * back
            step += 1
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with ``_score``, the chance that a text is of class 1.

    The whole text counts and nothing else. Null and empty texts get the model's score for no
    evidence. Repeated rows are scored alike; other columns are kept, but one named ``_score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(text: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(text))

    return documents.withColumn("_score", scored("text"))
