"""Language identification for texts that mix languages.

A document is a mixture: each word comes from one language, with a likelihood from
the language's letter trigrams. Expectation-maximisation estimates the proportions
of the languages, and a likelihood that charges for every language decides which
ones the document really holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.text_arrays import slices

UNKNOWN = "und"
BUCKETS = 1 << 16
# Labelled documents to learn from; more of them hardly change trigram frequencies.
TRAIN_DOCS = 20_000
STEPS = 10
RANKING_STEPS = 3
# One more language must raise the log-likelihood by this many times log(words).
PENALTY = 3.0


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each hashed trigram (rows) in each language (columns)."""

    languages: list[str]
    log_prob: np.ndarray


def _letters(text: Column) -> Column:
    """Lower-case words of letters, separated by single spaces."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of the texts, where each word's trigrams start, and the first word of each text.

    A word's trigrams end at its letters and at the space after it. Every text must hold a word.
    """
    stripped = [t.strip(" ") for t in texts]
    codes = np.frombuffer((" " + " ".join(stripped) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in stripped])
    padded = np.concatenate(([np.uint32(32)], codes))
    h = padded[2:] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77) + padded[:-2] * np.uint32(0xC2B2AE3D)
    h = ((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    word_starts = np.flatnonzero(codes[:-1] == 32)
    first_words = np.searchsorted(word_starts, np.concatenate(([0], ends[:-1])))
    return h, word_starts, first_words


def drawn(doc_id: Column, share: Column | float) -> Column:
    """Whether a document is in a sample of about this share of all ids, chosen by a hash of the id."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 1) <= F.lit(share) * float(1 << 63)


def documents_per_language(counts: list[int], max_docs: int) -> float:
    """The most documents that each language may have so that all have ``max_docs`` together."""
    left = max_docs
    for i, n in enumerate(sorted(counts)):
        even = left / (len(counts) - i)
        if n > even:
            return even
        left -= n
    return float(max_docs)


def learn_languages(labelled: DataFrame, max_docs: int = TRAIN_DOCS) -> LanguageModel:
    """Trigram frequencies per language from ``labelled`` (doc_id, text, lang).

    Uses all labelled documents or, beyond ``max_docs``, a sample of the languages
    that have the most, so that rare ones stay whole.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    most = documents_per_language(list(counts.values()), max_docs)
    shares = [(lang, min(1.0, most / n)) for lang, n in counts.items()]
    known = labelled.sparkSession.createDataFrame(shares, "lang string, share double")
    sample = usable.join(F.broadcast(known), "lang").where(drawn(F.col("doc_id"), F.col("share")))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, group in frame.groupby("lang"):
                total = np.zeros(BUCKETS, np.int64)
                for _, texts in slices(group["text"].tolist()):
                    total += np.bincount(_trigrams(texts)[0], minlength=BUCKETS)
                seen = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    counts = sample.select("lang", _letters(F.col("text")).alias("text")).mapInPandas(count, "lang string, bucket int, n long")
    found = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    for k, lang in enumerate(languages):
        own = found[found["lang"] == lang]
        table[own["bucket"].to_numpy(), k] += own["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0, keepdims=True)).astype(np.float32))


def _fit(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions and log-likelihood of each document's mixture over its ``allowed`` languages.

    Languages are the rows of all matrices. ``likelihood`` has a column per word,
    the others one per document; ``first`` names each document's first word.
    """
    words = np.diff(first, append=likelihood.shape[1])
    mixture = allowed / allowed.sum(axis=0)
    for _ in range(steps):
        share = likelihood * np.repeat(mixture, words, axis=1)
        share /= share.sum(axis=0) + np.float32(1e-30)
        mixture = np.add.reduceat(share, first, axis=1) / words.astype(np.float32)
    total = np.log((likelihood * np.repeat(mixture, words, axis=1)).sum(axis=0) + np.float32(1e-30))
    return mixture, np.add.reduceat(total, first)


def language_mixtures(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Proportions of the model's languages (rows) in each text; languages that a text does not need get 0.

    The texts hold words of lower-case letters, at least one each.
    """
    grams, word_starts, first = _trigrams(texts)
    evidence = np.stack([np.add.reduceat(column[grams], word_starts) for column in model.log_prob.T.copy()])
    evidence -= evidence.max(axis=0)
    likelihood = np.exp(evidence)
    words = np.diff(first, append=likelihood.shape[1])
    rough, _ = _fit(likelihood, first, np.ones((len(model.languages), len(texts)), np.float32), RANKING_STEPS)
    rank = (-rough).argsort(axis=0, kind="stable").argsort(axis=0)
    best = (rank == 0).astype(np.float32)
    value = np.add.reduceat(np.take_along_axis(evidence, np.repeat(rough.argmax(axis=0), words)[None], 0)[0], first)
    # Add the next language of each document while that pays.
    adding = np.arange(len(texts))
    for size in range(2, len(model.languages) + 1):
        columns = np.repeat(np.isin(np.arange(len(texts)), adding), words)
        starts = np.cumsum(words[adding]) - words[adding]
        fitted, fit = _fit(likelihood[:, columns], starts, (rank[:, adding] < size).astype(np.float32), STEPS)
        pays = fit - PENALTY * np.log(words[adding] + 1) > value[adding]
        adding, fitted, fit = adding[pays], fitted[:, pays], fit[pays]
        if not len(adding):
            break
        best[:, adding], value[adding] = fitted, fit
    return best


def main_language(text: Column, model: LanguageModel) -> Column:
    """The language of a text as a struct: lang_pred, score and languages, the proportions of those found.

    ``score`` is the proportion of the main language, ``lang_pred``. A text that is
    null or has no letter is ``und`` with score 0, as is everything if the model
    knows no language.
    """
    names = np.array(model.languages, dtype=object)

    def predict(texts: pd.Series) -> pd.DataFrame:
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        found: list[dict[str, float]] = [{} for _ in range(len(texts))]
        known = np.flatnonzero(texts.str.strip(" ").astype(bool)) if len(names) else np.array([], int)
        for at, part in slices(texts.to_numpy(object)[known].tolist()):
            mixture, rows = language_mixtures(part, model), known[at : at + len(part)]
            lang[rows], score[rows] = names[mixture.argmax(axis=0)], np.minimum(1.0, mixture.max(axis=0))
            for row, shares in zip(rows, mixture.T):
                found[row] = {names[k]: float(shares[k]) for k in np.flatnonzero(shares)}
        return pd.DataFrame({"lang_pred": lang, "score": score, "languages": found})

    schema = "lang_pred string, score double, languages map<string,double>"
    return F.pandas_udf(predict, schema)(F.coalesce(_letters(text), F.lit("")))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id and the fields of ``main_language``. Other columns are ignored."""
    return docs.select("doc_id", main_language(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is in the fold that models never learn from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)) == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of all stored documents, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    unseen = held_out(F.col("doc_id"), 4, 2)
    found = identify_languages(docs, learn_languages(docs.where(~unseen)))
    return found.select("doc_id", unseen.alias("held_out"), "lang_pred", "score", "languages")
