"""Find credentials in documents through a ledger of contents that were scanned before.

Texts are addressed by their SHA-256, so a text is scanned once however many documents, or
versions of documents, hold it. The ledger keeps what each version of the rules found in each
text; a later run scans only texts that the current rules have not seen, and joins the findings
back to every document. Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import set_aside
from tessera.storage import TableStore


@dataclass(frozen=True)
class Rule:
    """``pattern`` in Java syntax. A match counts if its group ``group`` has ``least`` characters.
    ``hint`` is a cheap pattern that every text with a counting match contains."""

    kind: str
    pattern: str
    group: int
    least: int
    hint: str


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6, r"(?i)(?:passw|secret|token|api_?key)"),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, r"AKIA[A-Z0-9]{16}"),
    Rule("hex", r"[0-9a-f]+", 0, 24, r"[0-9a-f]{24}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1, r"PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30, r"eyJ[A-Za-z0-9_-]+\.eyJ"),
)
RULES = BASE_RULES + MORE_RULES
#: Name a new version whenever a rule changes, and every text is scanned again.
RULES_VERSION = "2"

_FINDING = "array<struct<start:bigint,place:int,kind:string,end:bigint>>"


def _findings(rule: Rule, place: int) -> Column:
    """Start and end, in code points, of each counting match: the texts between matches and the
    matches themselves give the positions."""
    between = F.split("text", rule.pattern, -1)
    whole = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    counted = whole if rule.group == 0 else F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group))
    lengths = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(whole, F.length).alias("long"),
                           F.transform(counted, F.length).alias("counted"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(None).cast(_FINDING).alias("found"))
    empty = F.array().cast(_FINDING)

    def step(state: Column, m: Column) -> Column:
        begin = state["at"] + m["gap"]
        end = begin + F.coalesce(m["long"], F.lit(0))
        finding = F.struct(begin.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        found = F.coalesce(state["found"], empty)
        return F.struct(end.alias("at"), F.when(m["counted"] >= rule.least, F.concat(found, F.array(finding)))
                        .otherwise(found).alias("found"))

    matches = F.aggregate(lengths, start, step, lambda state: F.coalesce(state["found"], empty))
    return F.when(F.col("text").rlike(rule.hint), matches).otherwise(empty)


def scan(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``texts`` with ``spans`` instead of ``text``: every finding's start, place of its rule in
    ``rules``, kind and end, by start, then rule. Positions count code points, the end excluded."""
    found = F.array_sort(F.concat(*[_findings(rule, i) for i, rule in enumerate(rules)]))
    return texts.withColumn("spans", found).drop("text")


class BlobLedger:
    """Findings by text and version of the rules, in tables below ``folder``, which every executor
    must reach. One writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, fresh: bool = False):
        self._store = TableStore(spark, folder, fresh=fresh)

    def _seen(self, version: str) -> DataFrame | None:
        """Contents that this version of the rules has scanned, with their findings."""
        parts = [p for p in self._store.part_names("findings") if p.startswith(f"{version}-")]
        return self._store.read("findings", parts=parts) if parts else None

    def scan_unseen(self, documents: DataFrame, rules: tuple[Rule, ...] = RULES,
                    version: str = RULES_VERSION) -> None:
        """Scan each distinct text of ``documents`` that ``version`` has not scanned yet, and
        commit the findings. A run that fails leaves the ledger as it was."""
        blobs = (documents.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256)))
        seen = self._seen(version)
        if seen is not None:
            blobs = blobs.join(seen.select("blob"), "blob", "left_anti")
        unseen = blobs.groupBy("blob").agg(F.first("text").alias("text"))
        number = len(self._store.part_names("findings"))
        self._store.write(scan(unseen, rules), "findings", f"{version}-{number}")

    def with_findings(self, documents: DataFrame, version: str = RULES_VERSION) -> DataFrame:
        """``documents`` with the findings in each text as ``_spans``; all must be scanned."""
        blob = F.sha2(F.coalesce("text", F.lit("")), 256)
        found = self._seen(version).select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
        return documents.withColumn("_blob", blob).join(found, "_blob", "left").drop("_blob")


def find_secrets(documents: DataFrame, folder: str, fresh: bool = False) -> DataFrame:
    """``documents`` with a column ``_spans``: every secret's start, place of its rule in ``RULES``,
    kind and end, by start, then rule. Only texts that the ledger in ``folder`` lacks are scanned.
    ``fresh``: the folder was just named and holds no ledger.

    Null texts count as empty and have no spans. Repeated rows come back as often as they are
    there. Columns may have any names but ``_spans`` and ``_blob``. An empty table gives an empty
    result.
    """
    ledger = BlobLedger(documents.sparkSession, folder, fresh)
    ledger.scan_unseen(documents)
    return ledger.with_findings(documents)


def redact_secrets(documents: DataFrame, folder: str, fresh: bool = False, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; secrets that overlap
    become one mark. A column ``n_chars`` follows the text. Odd rows are treated as in
    :func:`find_secrets`; a null text stays null."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring("text", (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        text = F.when(s["start"] >= state["at"], F.concat(state["text"], gap, F.lit(mark))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), text.alias("text"))

    def finish(state: Column) -> Column:
        return F.concat(state["text"], F.substring("text", (state["at"] + 1).cast("int"), F.lit(2**31 - 1)))

    documents, restored = set_aside(documents)
    found = find_secrets(documents, folder, fresh)
    clean = F.when(F.size("_spans") > 0, F.aggregate("_spans", start, step, finish)).otherwise(F.col("text"))
    out = found.withColumn("text", clean)
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out.select(*restored)
