"""Secrets in every version of every document, scanned once per content and rule.

Texts are addressed by their SHA-256. A ledger on shared storage records which
rules have scanned which blob and what they found. A run scans only the pairs of
blob and rule that the ledger lacks, adds them to it, and joins the findings back
to all documents that hold the blob. A rule's identifier includes its version, so
a changed rule scans everything again while the others do not.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.session import new_table_path


@dataclass(frozen=True)
class Rule:
    """A pattern whose leftmost non-overlapping matches are secrets.

    ``group`` names the part that must have ``min_length`` code points; shorter
    matches are dropped. ``base`` rules make up the stable core of the findings.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    version: int = 1
    base: bool = True

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


# A private key from its first line to the END line that matches. Without one, the key ends with its
# base64 lines: long ones, then a shorter last one. Lines may be quoted, or joined by a written-out \n.
_BREAK = r"""(?:[\s>#"',]|\\[nr])*+"""
PRIVATE_KEY = (
    r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+){0,1000}+-----END \1-----"
    rf"|(?:{_BREAK}[A-Za-z-]+: [^\n\\]*+)*+(?:{_BREAK}[A-Za-z0-9+/=]{{40,}}+)++"
    rf"""(?:{_BREAK}[A-Za-z0-9+/=]++(?=["',\x20\t\r]*+(?:\n|\\|$)))?+"""
    r"|)"
)

RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    # A run of 32 or more hexadecimal digits; shorter runs cannot hold one.
    Rule("hex", r"[0-9a-f]{32,}", min_length=32),
    Rule("private_key", PRIVATE_KEY, version=2, base=False),
)

SPAN = "array<struct<start:int,rank:int,end:int,kind:string,base:boolean,rule:string>>"


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's findings in a text as an array of spans (code points, end exclusive).

    The text between matches comes from splitting on the same pattern, so the
    running length of gaps and matches gives each match's position.
    """
    pattern = F.lit(rule.pattern)
    steps = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
    )

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.char_length(x["gap"])
        end = start + F.coalesce(F.char_length(x["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.base).alias("base"),
            F.lit(rule.id).alias("rule"),
        )
        long_enough = F.char_length(x["part"]) >= rule.min_length
        found = F.when(long_enough, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    none = F.array().cast(SPAN)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(steps, start, step, lambda acc: acc["spans"])).otherwise(none)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """What earlier runs have recorded (blob, rules, spans), or None before the first run."""
    try:
        return spark.read.schema(f"blob string, rules array<string>, spans {SPAN}").parquet(f"{ledger}/run=*")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_blobs(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date with ``docs`` (row, blob, text) and return it.

    One document per blob supplies the text to scan; it is found from ids and
    digests alone, so copies of a text are neither shuffled together nor scanned.
    """
    spark = docs.sparkSession
    ids = F.array(*(F.lit(r.id) for r in rules))
    todo = docs.groupBy("blob").agg(F.min("row").alias("row"))
    known = read_ledger(spark, ledger)
    if known is None:
        todo = todo.withColumn("missing", ids)
    else:
        seen = known.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        todo = todo.join(seen, "blob", "left").select(
            "blob", "row", F.array_except(ids, F.coalesce("seen", F.array().cast("array<string>"))).alias("missing")
        )
    texts = docs.join(todo.where(F.size("missing") > 0), ["row", "blob"])
    spans = [
        F.when(F.array_contains("missing", r.id), rule_spans(F.col("text"), r, i)).otherwise(F.array().cast(SPAN))
        for i, r in enumerate(rules)
    ]
    found = texts.select("blob", F.col("missing").alias("rules"), F.concat(*spans).alias("spans"))
    found.dropDuplicates(["blob"]).write.parquet(f"{ledger}/run={uuid.uuid4().hex}")
    return read_ledger(spark, ledger)


def _versions(docs: DataFrame, *columns: str) -> DataFrame:
    """The documents' blobs beside ``columns``; ``row`` only tells documents apart."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        *columns, F.coalesce("doc_id", F.lit(-1)).alias("row"), F.sha2(text, 256).alias("blob"), text.alias("text")
    )


def blob_findings(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The blobs of ``docs`` that hold secrets: blob, spans (in text order, found by ``rules``)."""
    return (
        scan_blobs(_versions(docs), ledger, rules)
        .select("blob", F.explode("spans").alias("span"))
        .where(F.col("span.rule").isin([r.id for r in rules]))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set("span")).alias("spans"))
    )


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: doc_id, spans (array in text order).

    Scans what the ledger folder ``ledger`` lacks. A null text counts as empty;
    null and repeated ids keep their rows, each with its own text's findings.
    Other columns are ignored, and an empty table gives an empty result.
    """
    found = blob_findings(docs, ledger, rules)
    paths = _versions(docs, "doc_id").select("doc_id", "blob").join(found, "blob", "left")
    return paths.select("doc_id", F.coalesce("spans", F.array().cast(SPAN)).alias("spans"))


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """The text with each run of overlapping spans replaced by ``mask``."""

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        new = F.when(s["start"] >= acc["at"], F.concat(acc["out"], gap, F.lit(mask))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), new.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    end = F.char_length(text)
    return F.aggregate(spans, start, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, end)))


def mask_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """The documents with every finding replaced by ``mask``; rows, columns and other texts stay as they are."""
    found = blob_findings(docs, ledger, rules).select(F.col("blob").alias("_found_blob"), F.col("spans").alias("_found"))
    joined = docs.join(found, F.sha2(docs["text"], 256) == F.col("_found_blob"), "left")
    text = F.when(F.col("_found").isNull(), docs["text"]).otherwise(mask_spans(docs["text"], F.col("_found"), mask))
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def _spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digest(found: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings per document as counts of the base kinds, a digest of the base spans, and all spans as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    return found.select(
        "doc_id",
        *(count(r.kind) for r in rules if r.base),
        F.sha2(_spans_text(base), 256).alias("base_sha256"),
        _spans_text(F.col("spans")).alias("spans"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all stored documents, with a ledger of their own."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return secret_digest(find_secrets(docs, new_table_path(spark, "secret-ledger")))
