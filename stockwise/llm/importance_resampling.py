"""Importance resampling: draw the documents that look like a target text collection.

A document's features are its runs of words, counted in hashed buckets. A bucket that
is more common in the target texts than in the corpus gains, one that is rarer loses, and
a document weighs the mean gain of its features. Adding Gumbel noise to the weights and
taking the highest sums draws documents without replacement, each with a chance in
proportion to its importance.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators.ranking import running_totals
from stockwise.session import materialize

# Words are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

LONGEST_RUN = 1
BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024


def word_runs(text: bytes, longest: int) -> Iterator[bytes]:
    """All runs of 1 to ``longest`` words of a text, each joined by single spaces.

    Separators are collapsed first. Matches may overlap, so a pattern of n words that must
    start and end at word boundaries finds every run of n words.
    """
    words = b" ".join(text.translate(_WORD_BYTES).split())
    for n in range(1, longest + 1):
        run = regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (n - 1))
        for match in run.finditer(words, overlapped=True):
            yield words[match.start() : match.end()]


def features(text: Column, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> Column:
    """A text's features as a struct: n_words, n_features and found, the bucket of every feature; null has none."""
    width = np.min_scalar_type(buckets - 1)

    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = np.fromiter((crc32(run) % buckets for run in word_runs(text, longest)), width)
            rows.append((len(text.translate(_WORD_BYTES).split()), len(found), found.tobytes()))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "found"])

    schema = "n_words long, n_features long, found binary"
    return F.pandas_udf(count, schema)(F.coalesce(text, F.lit("")).cast("binary"))


def bucket_counts(found: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features per bucket over all rows of ``found``; ``buckets`` sums are all that reaches the driver."""
    width = np.min_scalar_type(buckets - 1)

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for frame in frames:
            for data in frame["found"]:
                total += np.bincount(np.frombuffer(data, width), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": seen, "n": total[seen]})

    out = np.zeros(buckets, np.int64)
    for bucket, n in found.select("found").mapInPandas(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def mean_gain(found: Column, gains: np.ndarray) -> Column:
    """The mean of ``gains`` over a document's features, rounded down; 0 without features."""
    width = np.min_scalar_type(len(gains) - 1)

    def weigh(series: pd.Series) -> pd.Series:
        sums = (gains[np.frombuffer(data, width)] for data in series)
        return pd.Series([int(s.sum()) // len(s) if len(s) else 0 for s in sums], dtype="int64")

    return F.pandas_udf(weigh, "long")(found)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise in thousandths, fixed by the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    longest: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words, those like ``target`` (text) more often.

    Returns a row per document of ``docs`` (doc_id, text): doc_id, n_features, weight, score
    (weight plus noise) and rank in the draw, null if not drawn. Equal scores rank by
    doc_id. A null text has no words and is never drawn. Repeated rows are documents of
    their own with equal scores, other columns are ignored, and empty tables are allowed.
    """
    scanned = materialize(docs.select("doc_id", features(F.col("text"), longest, buckets).alias("f")).select("doc_id", "f.*"))
    source = bucket_counts(scanned, buckets)
    wanted = bucket_counts(target.select(features(F.col("text"), longest, buckets).alias("f")).select("f.found"), buckets)
    ratio = (wanted + 1.0) * (source.sum() + buckets) / ((source + 1.0) * (wanted.sum() + buckets))
    gains = np.floor(1000 * np.log(ratio)).astype(np.int64)
    weighed = scanned.select("doc_id", "n_words", "n_features", mean_gain(F.col("found"), gains).alias("weight"))
    scored = materialize(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    eligible = scored.where(F.col("n_words") >= min_words)
    drawn = percent * eligible.count() // 100
    placed = running_totals(eligible, [-F.col("score"), F.col("doc_id")], None)
    ranked = placed.withColumn("rank", F.when(F.col("_position") <= drawn, F.col("_position")))
    short = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(short.columns).union(short).drop("n_words")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the stored documents, drawn for their likeness to the benchmark texts."""
    docs, target = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target)
