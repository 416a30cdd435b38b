"""Ranked search against scoring every document, on small rows with odd cases."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from stockwise.llm import lexical_search as ls

TERM = re.compile(ls.TERM)


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs: list, queries: dict, k: int) -> set:
    held = [(i, terms(t)) for i, t in docs if i is not None]
    n_docs, n_terms = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    df = Counter(term for _, words in held for term in set(words))
    out = set()
    for item, text in queries.items():
        scores = []
        for i, words in held:
            score, long = 0, 10 + 90 * len(words) * n_docs // n_terms
            for term in set(terms(text)) & set(words):
                weight, tf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1))), words.count(term)
                score += weight * (10**9 * tf // (1000 * tf + 8 * long))
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def corpus() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "日本", "don't", "Mixed-CASE"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.choice([1, 5, 20, 80]))) for _ in range(5000)]
    texts += [None, "", "... !!", texts[3], texts[3], "w1 " * 30_000]
    return [*((rng.randrange(10**12), t) for t in texts), (None, "w59 without an id")]


def test_numbers_survive_compression():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**28 - 1, 2**28, 2**34])
    assert (ls.decompress(ls.compress(values)[0].tobytes()) == values).all()


def test_search_equals_scoring_every_document(spark, monkeypatch):
    docs = corpus()
    queries = {1: "w1 w2 w3", 2: "été 日本 W59 w58", 3: "nothing known", 4: "", 5: None, 6: "w0 w0 w0", 7: " ".join(f"w{i}" for i in range(60)), 8: "don mixed"}
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, term string, n int").coalesce(1)
    items = spark.createDataFrame([*queries.items(), (1, "w1 w2 w3"), (None, "w1")], "item_id long, text string")
    want = brute_force(docs, queries, 10)
    assert len(want) > 40
    assert {tuple(r) for r in ls.search(ls.build_index(frame), items).collect()} == want
    # Small shards and batches, so that results are merged.
    monkeypatch.setattr(ls, "BATCH_TERMS", 30)
    monkeypatch.setattr(ls, "SHARD_BYTES", 100_000)
    index = ls.build_index(frame)
    assert index.select("shard").distinct().count() > 3
    assert {tuple(r) for r in ls.search(index, items).collect()} == want
    assert ls.search(ls.build_index(frame.limit(0)), items).count() == 0
    assert ls.search(index, items.limit(0)).count() == 0
