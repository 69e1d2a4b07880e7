"""Named queries: each applies one operator to its whole table with production settings.

Every function takes a session and a folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.licenses import scan_licenses
from tessera.llm.manifest import prove_rows
from tessera.llm.mixing import plan_mix
from tessera.llm.packing import pack
from tessera.llm.quality import score_quality, train_quality
from tessera.llm.ranked_search import build_index, search_index
from tessera.llm.secret_scan import BASE_RULES, find_secrets
from tessera.llm.shards import shard_documents
from tessera.llm.shingle_join import shingle_components
from tessera.llm.vector_codes import link_vectors
from tessera.llm.vector_tree import nearest_vectors
from tessera.llm.warc import read_archives, write_archives
from tessera.session import new_work_folder

TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = [5, 2, 1]
#: Documents scoring less are taken for low quality.
QUALITY_THRESHOLD = 0.7


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = pack(_read(spark, folder, "documents"), tokenizer_path(), 1024)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out() -> Column:
    """A quarter of the documents, whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, by a model of the labelled ones."""
    documents = _read(spark, folder, "documents")
    labels = _read(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(documents, train_quality(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("_score").alias("score"),
                         (F.col("_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    return scan_licenses(_read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return plan_mix(_read(spark, folder, "documents"), SOURCE_WEIGHTS).select("doc_id", "size", "source_size", "target", "taken")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return link_vectors(_read(spark, folder, "embeddings"), 0.93)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    return nearest_vectors(_read(spark, folder, "embeddings"), "vec_id % 20 = 0", 20)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from the archives that were written for it."""
    archives = new_work_folder(spark, "warc")
    write_archives(_read(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return shingle_components(_read(spark, folder, "documents"), shingle=3, percent=90)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and the like."""
    found = find_secrets(_read(spark, folder, "documents").select("doc_id", "text"), new_work_folder(spark, "secrets"), fresh=True)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("_spans", lambda s: s["place"] < len(BASE_RULES))
    return found.select("doc_id", *[count(rule.kind) for rule in BASE_RULES], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("_spans")).alias("spans"))


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in 40 shards of nearly equal bytes."""
    dealt = shard_documents(_read(spark, folder, "documents").select("doc_id", "text"), 40, new_work_folder(spark, "shards"))
    return dealt.select("document.doc_id", "size", F.crc32(F.coalesce("document.text", F.lit(""))).alias("text_crc32"),
                        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A hash tree per language over all documents, and whether each document still agrees with it
    after every third one, by a hash of its id, had its text put in lower case."""
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0,
                     F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    proven = prove_rows(_read(spark, folder, "documents"), ["doc_id", "source", "lang", "n_chars", "text"],
                        group="lang", order="doc_id", received={"text": changed})
    siblings = F.array_join(F.transform("proof", lambda side: F.concat(side["left"], side["right"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         "folded_root", "verified")


def documents_ranked_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, word by word."""
    index = build_index(_read(spark, folder, "documents"), new_work_folder(spark, "term-index"))
    return search_index(index, _read(spark, folder, "benchmark"), 20)
