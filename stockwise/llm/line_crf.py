"""Text quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its score depends on features of the line and of its
neighbours, and a transition score favours runs of equal lines. Forward and
backward passes give each line's marginal probability of being good; their mean,
weighted by length, is the document's quality, mapped to a probability by a
logistic curve. With two states, all messages are log-odds, one number per line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.language_mix import drawn, held_out
from stockwise.llm.text_arrays import joined, slices, span_hashes, word_spans

# Labelled documents to learn from; more of them hardly change some 30 weights.
TRAIN_DOCS = 6_000
GOOD_FROM = 0.3
N_FEATURES = 10


@dataclass(frozen=True)
class LineModel:
    """Weights for own and neighbours' features, transitions [from, to], scaling, and the final curve."""

    weights: np.ndarray
    transitions: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    slope: float = 1.0
    shift: float = 0.0


def _kinds() -> np.ndarray:
    """Per byte: 1 lower case, 2 upper case, 3 digit, 4 white space, 5 other ASCII mark, 6 part of another character."""
    kind = np.full(256, 5, np.uint8)
    kind[97:123], kind[65:91], kind[48:58], kind[128:] = 1, 2, 3, 6
    kind[[9, 10, 11, 12, 13, 32]] = 4
    return kind


_KINDS = _kinds()


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of the texts, the lines' lengths in bytes, and the first line of each text."""
    data, text_starts = joined(texts)
    kind = _KINDS[data]
    line_ends = np.flatnonzero(data == 10)
    line_starts = np.concatenate(([0], line_ends[:-1] + 1))
    first = np.searchsorted(line_starts, text_starts[:-1])
    length = (line_ends - line_starts).astype(np.float32)
    size = length + 1
    part = [np.add.reduceat(kind == k, line_starts, dtype=np.int32) / size for k in (2, 3, 5)]
    starts, ends = word_spans(kind != 4)
    words, line_of = span_hashes(data, starts, ends), np.searchsorted(line_starts, starts, "right") - 1
    n_words = np.bincount(line_of, minlength=len(line_starts)).astype(np.float32)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (line_of[1:] == line_of[:-1])
    order = np.lexsort((words, line_of))
    same = (words[order][1:] == words[order][:-1]) & (line_of[order][1:] == line_of[order][:-1])
    repeats = np.bincount(line_of[order][1:][same], minlength=len(line_starts))
    text_of = np.repeat(np.arange(len(texts)), np.diff(first, append=len(line_starts)))
    hashes = span_hashes(data, line_starts, line_ends)
    order = np.lexsort((hashes, text_of))
    copy = np.zeros(len(line_starts), np.float32)
    copy[order[1:]] = (hashes[order][1:] == hashes[order][:-1]) & (text_of[order][1:] == text_of[order][:-1]) & (length[order][1:] > 0)
    per_word = n_words + 1
    features = [
        np.log1p(length), length / per_word / 10, *part, np.bincount(line_of[again], minlength=len(line_starts)) / per_word,
        repeats / per_word, copy, length == 0, np.sqrt(part[2]),
    ]
    return np.stack(features, axis=1).astype(np.float32), length, first


def _emissions(model: LineModel, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each line from its own and its neighbours' features, and the design matrix."""
    own = (features - model.centre) / model.spread
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first], after[np.append(first[1:], len(own)) - 1] = 0, 0
    design = np.hstack([own, before, after, np.ones((len(own), 1), np.float32)])
    return design @ model.weights, design


def _messages(odds: np.ndarray, first: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward log-odds of each line (its own included) and backward log-odds (its own left out)."""
    lines = np.diff(first, append=len(odds))
    order = np.argsort(-lines, kind="stable")
    starts, counts = first[order], lines[order]
    still = np.searchsorted(-counts, -np.arange(1, counts[0] + 1), "right")  # texts with a t-th line
    pass_on = lambda x, t: np.logaddexp(t[0, 1], t[1, 1] + x) - np.logaddexp(t[0, 0], t[1, 0] + x)
    forward, backward = odds.copy(), np.zeros_like(odds)
    for t in range(1, counts[0]):
        at = starts[: still[t]] + t
        forward[at] += pass_on(forward[at - 1], step)
    for t in range(counts[0] - 1, 0, -1):
        at = starts[: still[t]] + t
        backward[at - 1] = pass_on(backward[at] + odds[at], step.T)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _good_share(model: LineModel, features: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The length-weighted mean of the lines' marginals, as log-odds."""
    odds, _ = _emissions(model, features, first)
    forward, backward = _messages(odds, first, model.transitions)
    weight = length + 1
    share = np.add.reduceat(_sigmoid(forward + backward) * weight, first) / np.add.reduceat(weight, first)
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def fit_line_model(texts: list[str], good: np.ndarray, steps: int = 150, ridge: float = 1e-2) -> LineModel:
    """Weights that make the labelled texts' lines likely, each line taking its text's label."""
    parts = [line_features(part) for _, part in slices(texts)]
    features, length = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
    before = np.cumsum([0, *(len(p[0]) for p in parts)])
    first = np.concatenate([p[2] + at for p, at in zip(parts, before)])
    lines = np.diff(first, append=len(features))
    label = np.repeat(good.astype(np.float32), lines)
    inner = np.setdiff1d(np.arange(len(features)), first)  # lines with a line before them
    # Both labels and all documents count alike, however many lines they have.
    share = np.where(good == 1, 0.5 / max(1, good.sum()), 0.5 / max(1, (1 - good).sum()))
    weight = np.repeat(share / lines, lines)
    params, transitions = np.zeros(3 * N_FEATURES + 1), np.zeros((2, 2))
    model = LineModel(params, transitions, features.mean(axis=0), features.std(axis=0) + 1e-3)
    moments = [np.zeros(len(params) + 4), np.zeros(len(params) + 4)]
    for i in range(1, steps + 1):
        odds, design = _emissions(model, features, first)
        forward, backward = _messages(odds, first, model.transitions)
        gradient = design.T @ (weight * (label - _sigmoid(forward + backward)))
        pairs = np.stack([model.transitions[a, b] + a * forward[inner - 1] + b * (odds + backward)[inner] for a in (0, 1) for b in (0, 1)])
        pairs = np.exp(pairs - pairs.max(axis=0))
        pairs /= pairs.sum(axis=0)
        seen = np.stack([(label[inner] == a) & (label[inner] == b) for a in (0, 1) for b in (0, 1)])
        both = np.concatenate([gradient - ridge * model.weights, ((seen - pairs) * weight[inner]).sum(axis=1) - ridge * model.transitions.ravel()])
        moments = [0.9 * moments[0] + 0.1 * both, 0.99 * moments[1] + 0.01 * both**2]
        move = 0.1 * (moments[0] / (1 - 0.9**i)) / (np.sqrt(moments[1] / (1 - 0.99**i)) + 1e-8)
        model = LineModel(model.weights + move[:-4], model.transitions + move[-4:].reshape(2, 2), model.centre, model.spread)
    slope, shift, x = 1.0, 0.0, _good_share(model, features, length, first)
    for _ in range(500):
        error = good - _sigmoid(slope * x + shift)
        slope, shift = slope + 0.1 * (error * x).mean() - 1e-4 * slope, shift + 0.3 * error.mean()
    return LineModel(model.weights, model.transitions, model.centre, model.spread, float(slope), float(shift))


def learn_quality(docs: DataFrame, labels: DataFrame, max_docs: int = TRAIN_DOCS) -> LineModel:
    """Fit the model on documents with a quality label (1 good, 0 bad).

    Uses all of them or, beyond ``max_docs``, a share chosen by a hash of the id. Without
    any, as in empty tables, the model knows nothing and gives every document 0.5.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality").dropDuplicates(["doc_id"])
    sample = known.where(drawn(F.col("doc_id"), min(1.0, max_docs / max(1, known.count()))))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("doc_id").toPandas()
    if rows.empty:
        return LineModel(np.zeros(3 * N_FEATURES + 1), np.zeros((2, 2)), np.zeros(N_FEATURES), np.ones(N_FEATURES))
    return fit_line_model(rows["text"].fillna("").tolist(), rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """One row per document: doc_id and score, the probability that it is good.

    A null text counts as empty, which is one empty line. Ids may be null or
    repeated, and other columns are ignored.
    """

    def score(texts: pd.Series) -> pd.Series:
        found = np.zeros(len(texts))
        for at, part in slices(texts.tolist()):
            share = _good_share(model, *line_features(part))
            found[at : at + len(part)] = _sigmoid(model.slope * share + model.shift)
        return pd.Series(found)

    return docs.select("doc_id", F.pandas_udf(score, "double")(F.coalesce("text", F.lit(""))).alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all stored documents, learnt from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    unseen = held_out(F.col("doc_id"), 5, 0)
    scores = score_quality(docs, learn_quality(docs, labels.where(~unseen)))
    return scores.select("doc_id", unseen.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
