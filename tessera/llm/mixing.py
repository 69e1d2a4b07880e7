"""Mix sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

Every source has a target number of words. Each source's documents are dealt into shards of
bounded size, and all shards compete for blocks: a shard's claim is its part of its source's
target, and blocks go to the highest quotients claim / 0.5, claim / 1.5, claim / 2.5, and so on.
That gives each shard a whole number of blocks. The shard takes them from a seeded place in its
seeded order of documents, going round as often as the quota needs, so documents stay whole
except at the two ends.

Everything is built from DataFrame functions. Most quotients need no ranking: with n shards, all
but about 2 n of them are decided by comparison with the average claim per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.llm.columns import set_aside
from tessera.operators.keys import assign_dense_keys
from tessera.session import new_work_folder

WORD = r"[^\x20\x09-\x0D]+"
#: Between a word and the white space after it; cutting there loses no character.
_AFTER_WORD = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def _targets(sources: DataFrame, weights: list[float], most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target``: all words shared by weight, where no source
    gets more than ``most`` times its size and what it leaves is shared again by weight."""
    named = assign_dense_keys(sources.where("source is not null"), "source", "place")
    last = named.agg(F.count("*")).first()[0]
    ranked = named.unionByName(sources.where("source is null").withColumn("place", F.lit(last + 1).cast("long")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = ranked.select("source", "source_size", weight.alias("weight"),
                           (F.col("source_size") * float(most)).alias("limit")).checkpoint()
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    share, capped = 0.0, None
    while True:
        full = F.col("limit") <= F.lit(share) * F.col("weight")
        row = ranked.agg(F.count_if(full).alias("n"), F.sum(F.when(full, F.col("limit"))).alias("given"),
                         F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if row["n"] == capped or not row["open"]:
            break
        capped, share = row["n"], max(share, (total - (row["given"] or 0.0)) / row["open"])
    return ranked.select("source", "source_size", F.least("limit", F.lit(share) * F.col("weight")).alias("target"))


def _quotas(shards: DataFrame, block_words: int) -> DataFrame:
    """``shards`` with ``quota``, their number of blocks by highest quotients."""
    row = shards.agg(F.count("*").alias("n"), F.sum("claim").alias("all")).first()
    n, claims = row["n"], row["all"] or 0.0
    blocks = int(claims // block_words)

    def seats(price: float) -> Column:  # quotients claim / (k - 0.5) of at least this price
        return F.floor(F.col("claim") / F.lit(price) + 0.5).cast("long")

    sure = seats(claims / (blocks - n / 2)) if blocks > n / 2 else F.lit(0).cast("long")
    most = seats(claims / (blocks + n / 2)) if claims else F.lit(0).cast("long")
    bounds = shards.withColumns({"sure": sure, "most": F.greatest(sure, most)})
    left = blocks - (bounds.agg(F.sum("sure")).first()[0] or 0)
    open_seats = (bounds.where("most > sure")
                  .select("shard", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))).alias("k"), "claim")
                  .select(F.struct((-F.col("claim") / (F.col("k") - 0.5)).alias("quotient"), "shard", "k").alias("seat")))
    won = (assign_dense_keys(open_seats, "seat", "place").where(F.col("place") <= left)
           .groupBy("seat.shard").agg(F.count("*").alias("won")))
    return (bounds.join(won, "shard", "left")
            .select("shard", "words", (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota")))


def plan_mix(documents: DataFrame, weights: list[float], most: float = 3.0, block_words: int | None = None,
             shard_words: int = 250_000, seed: int = 0) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size`` (words, ended by white space),
    ``source_size``, ``target`` (its source's), ``taken`` (words the mix takes, repeats counted)
    and ``pieces``, the taken word ranges, ``from`` included and ``to`` excluded.

    ``weights`` go to the sources in code-point order, over and over; a null source comes last.
    A source takes its target to within half a block per shard, and no document is taken more
    than ``most`` times (a whole number). The same rows, parameters and seed give the same mix in any order of rows.
    Null and empty texts have size 0 and are not taken; rows that repeat a ``doc_id`` must be made
    distinct first. Blocks have ``block_words`` words; by default 64, or fewer where the smallest
    target is below 6400, so that small sources get their share too. Other columns are ignored, whatever their names; an empty table gives an empty result.
    """
    spark, rounds = documents.sparkSession, int(most)
    folder = new_work_folder(spark, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    (documents.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("order"))
     .write.parquet(f"{folder}/sizes"))
    sizes = spark.read.parquet(f"{folder}/sizes")
    targets = _targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, rounds)
    targets.write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets").withColumnRenamed("source", "of")
    if block_words is None:
        smallest = targets.where("target > 0").agg(F.min("target")).first()[0] or 1
        block_words = int(min(max(smallest // 100, 1), 64))
    number = F.pmod("order", F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)))
    dealt = (sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("shard", F.struct("source", number.alias("number"))))
    shards = (dealt.groupBy("shard").agg(F.sum("size").alias("words"), F.max("target").alias("target"),
                                         F.max("source_size").alias("source_size"))
              .where("words > 0")
              .select("shard", "words", (F.col("target") * F.col("words") / F.col("source_size")).alias("claim"))
              .checkpoint())
    quotas = _quotas(shards, block_words).select(
        F.col("shard.source").alias("of"), F.col("shard.number").alias("number"), "words",
        F.least(F.col("quota") * block_words, F.col("words") * rounds).alias("take"),
        F.pmod(F.xxhash64(F.lit(seed), "shard.source", "shard.number"), "words").alias("begin"))
    running = (Window.partitionBy("source", "shard.number").orderBy("order", "doc_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = (dealt.withColumns({"at": F.coalesce(F.sum("size").over(running), F.lit(0)), "number": F.col("shard.number")})
              .drop("shard", "order").withColumnRenamed("number", "shard_number"))
    # The shard's words in a ring: [begin, begin + take) can meet a document once more than rounds.
    joined = placed.join(quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard_number") == F.col("number")), "left")
    met = F.transform(F.sequence(F.lit(0), F.lit(rounds)), lambda lap: F.struct(
        F.greatest(F.col("begin") - F.col("at") - lap * F.col("words"), F.lit(0)).alias("from"),
        F.least(F.col("begin") + F.col("take") - F.col("at") - lap * F.col("words"), F.col("size")).alias("to")))
    pieces = F.filter(F.coalesce(met, F.array()), lambda p: p["from"] < p["to"])
    return (joined.withColumn("pieces", pieces)
            .select("doc_id", "source", "size", "source_size", "target",
                    F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["to"] - p["from"]).alias("taken"),
                    "pieces"))


def with_row_ids(documents: DataFrame, distinct: bool = False) -> DataFrame:
    """``documents`` with ``_row``, an id that no two rows share: the ``doc_id``, or for further rows
    of the same one a hash above 2**62, so that they come last. The same rows get the same ids in
    any order of rows. ``distinct`` keeps one row per ``doc_id`` and text."""
    spark = documents.sparkSession
    folder = new_work_folder(spark, "row-ids")
    (documents.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null")
     .select("doc_id").write.parquet(f"{folder}/repeated"))
    repeated = spark.read.parquet(f"{folder}/repeated")
    own = F.col("doc_id").cast("long")
    if repeated.isEmpty():
        return documents.withColumn("_row", own)
    order = F.xxhash64(*[F.col(f"`{name}`") for name in documents.columns])
    several = documents.join(repeated, "doc_id", "left_semi")
    if distinct:
        same = Window.partitionBy("doc_id", "text").orderBy(order)
        several = several.withColumn("_row", F.row_number().over(same)).where("_row = 1").drop("_row")
    several = several.withColumn("_row", F.row_number().over(Window.partitionBy("doc_id").orderBy(order)))
    late = F.shiftrightunsigned(F.xxhash64("doc_id", "_row"), 2).bitwiseOR(F.lit(1 << 62))
    return (documents.join(repeated, "doc_id", "left_anti").withColumn("_row", own)
            .unionByName(several.withColumn("_row", F.when(F.col("_row") == 1, own).otherwise(late))))


def mix_documents(documents: DataFrame, weights: list[float], **settings) -> DataFrame:
    """The mixed corpus itself: ``documents`` with the columns it has, a row per taken piece. A
    piece that is not the whole text holds its words and the white space before each.

    ``settings`` are those of :func:`plan_mix`, and so are the rules for odd rows, but rows that
    repeat a ``doc_id`` are documents of their own. A column ``n_chars`` is set to the piece's length.
    """
    documents, restored = set_aside(documents)
    rows = with_row_ids(documents)
    plan = (plan_mix(rows.select(F.col("_row").alias("doc_id"), "source", "text"), weights, **settings).where("taken > 0")
            .select(F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.explode("pieces").alias("_piece")))
    words = F.split("text", _AFTER_WORD)
    first, count = F.col("_piece.from"), F.col("_piece.to") - F.col("_piece.from")
    text = F.when(count == F.col("_size"), F.col("text")).otherwise(
        F.array_join(F.slice(words, (first + 1).cast("int"), count.cast("int")), ""))
    mixed = rows.join(plan, F.col("_row") == F.col("_id")).withColumn("text", text)
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return mixed.select(*restored)
