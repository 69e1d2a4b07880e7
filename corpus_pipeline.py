"""Turn a raw document table into packed training sequences, stage by stage.

Each stage reads what the one before it wrote, so a stopped run loses at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import set_aside
from tessera.llm.mixing import mix_documents, with_row_ids
from tessera.llm.packing import pack
from tessera.llm.quality import score_quality, train_quality
from tessera.llm.queries import QUALITY_THRESHOLD, SOURCE_WEIGHTS, held_out, tokenizer_path
from tessera.llm.secret_scan import redact_secrets
from tessera.llm.shingle_join import shingle_components
from tessera.session import new_work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, learned from the labelled ones, takes for low quality."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    model = train_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    docs, restored = set_aside(docs)
    return score_quality(docs, model).where(F.col("_score") >= QUALITY_THRESHOLD).select(*restored)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its runs of five words.
    Rows that repeat a ``doc_id`` with another text are documents of their own."""
    docs, restored = set_aside(docs)
    rows = with_row_ids(docs, distinct=True)
    groups = shingle_components(rows.select(F.col("_row").alias("doc_id"), "text"), shingle=5, percent=80)
    extra = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_row"))
    return rows.join(extra, "_row", "left_anti").select(*restored)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and the like by a mark."""
    return redact_secrets(docs, new_work_folder(spark, "secrets"), fresh=True)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take as much of each source as its weight asks for, repeating or leaving out documents."""
    return mix_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and cut into sequences of 1024 tokens; a row is one document's part of one sequence."""
    return pack(docs, tokenizer_path(), 1024)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", remove_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``; returns the last one's result."""
    folder = new_work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
