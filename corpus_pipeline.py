"""From raw documents to packed training sequences, one stage at a time.

Each stage takes the documents that the one before it kept, is written as Parquet
and read again by the next, so a lost executor costs part of a stage at most:

1. language: documents without a recognisable language go;
2. repeated lines: of lines that say nearly the same, one occurrence stays;
3. near duplicates: one document of each group stays;
4. secrets: credentials in the texts are masked;
5. packing: documents become sequences of 1024 tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.language_mix import UNKNOWN, learn_languages, main_language
from stockwise.llm.line_dedup import drop_repeated_lines
from stockwise.llm.near_dedup import near_duplicates
from stockwise.llm.packing import packed_sequences
from stockwise.llm.secret_scan import mask_secrets
from stockwise.session import materialize, new_table_path

# A text whose main language has a smaller share is a jumble of languages.
MIN_LANGUAGE_SHARE = 0.5


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars brought up to date, if they have that column."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a main language; the rest, null and letterless texts included, go."""
    found = main_language(F.col("text"), learn_languages(docs))
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= MIN_LANGUAGE_SHARE))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those with no text left go."""
    return _with_length(drop_repeated_lines(docs)).where(F.col("text").rlike(r"\S"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per group of near duplicates, and one row per id; rows without an id stay."""
    kept = materialize(near_duplicates(docs).where("kept").select("doc_id").distinct())
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where(F.col("doc_id").isNull()))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    return _with_length(mask_secrets(docs, new_table_path(spark, "secret-ledger")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of the documents' tokens."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_lines),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
