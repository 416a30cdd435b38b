"""Ranked lexical search: the documents that fit each query best, found without scoring all of them.

``build_index`` writes the postings of every term in compressed blocks, one shard of
documents after the other. Each block also says how often the term occurs in a document
at most and how short its shortest document is, which bounds the score of the whole block.

``search`` uses these bounds in every shard (Block-Max MaxScore). Terms are ordered by
the most they can add. Those that together cannot lift a document among the best found so
far are not essential: only the other terms name candidates. A candidate is then dropped
as soon as the bounds of its blocks show that it cannot succeed, before those blocks are
decompressed. The best documents of all shards are merged at the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.session import materialize

# A term is a run of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

# Text per shard; a longer document is a shard of its own.
SHARD_BYTES = 8 << 20
# Postings per block, and documents scored before the bound to beat is raised.
BLOCK = 128
WINDOW = 1024
# Terms of all queries that are searched for at once.
BATCH_TERMS = 100_000

# Rows without a term describe the documents of a shard: their number (n), terms (words), ids and lengths (data).
INDEX = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "n": pa.int64(),
        "words": pa.int64(),
        "last": pa.int64(),
        "most": pa.int64(),
        "shortest": pa.int64(),
        "data": pa.binary(),
    }
)
INDEX_DDL = "shard long, term string, n long, words long, last long, most long, shortest long, data binary"


def compress(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers below 2**35 as bytes, seven bits each, small ones in one; also the bytes of each number."""
    sizes = 1 + sum((values >= 1 << 7 * k).astype(np.int64) for k in range(1, 5))
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(sizes.sum(), np.uint8)
    for k in range(5):
        rows = np.flatnonzero(sizes > k)
        out[starts[rows] + k] = (values[rows] >> 7 * k & 127) | (sizes[rows] > k + 1) * 128
    return out, sizes


def decompress(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8).astype(np.int64)
    starts = np.flatnonzero(np.concatenate(([True], raw[:-1] < 128)))
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(starts, append=len(raw)))
    return np.add.reduceat((raw & 127) << 7 * place, starts)


def _index_shard(shard: int, ids: list[int], texts: list[bytes]) -> Iterator[pa.RecordBatch]:
    words = [text.translate(_TERM_BYTES).split() for text in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    described = {
        "shard": [shard], "term": [None], "n": [int((lengths > 0).sum())], "words": [int(lengths.sum())],
        "last": [None], "most": [None], "shortest": [None], "data": [np.stack([np.array(ids, np.int64), lengths]).tobytes()],
    }
    yield pa.RecordBatch.from_pydict(described, INDEX)
    if not lengths.any():
        return
    found = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode()
    doc = np.repeat(np.arange(len(ids)), lengths)
    pairs, counts = np.unique(found.indices.to_numpy().astype(np.int64) * len(ids) + doc, return_counts=True)
    term, doc = np.divmod(pairs, len(ids))
    place = np.arange(len(pairs)) - np.searchsorted(term, np.arange(len(found.dictionary)))[term]
    starts = np.flatnonzero(place % BLOCK == 0)
    sizes = np.diff(starts, append=len(pairs))
    # A block lists its first document, then the distance to each next one, with the term's occurrences in between.
    steps = np.diff(doc, prepend=0)
    steps[starts] = doc[starts]
    data, widths = compress(np.column_stack([steps, counts]).ravel())
    ends = np.cumsum(np.add.reduceat(widths, 2 * starts))
    offsets = pa.py_buffer(np.concatenate(([0], ends)).astype(np.int32))
    columns = [
        pa.array(np.full(len(starts), shard)),
        found.dictionary.take(pa.array(term[starts])).cast(pa.string()),
        pa.array(sizes),
        pa.nulls(len(starts), pa.int64()),
        pa.array(doc[starts + sizes - 1]),
        pa.array(np.maximum.reduceat(counts, starts).astype(np.int64)),
        pa.array(np.minimum.reduceat(lengths[doc], starts)),
        pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(data)]),
    ]
    yield pa.RecordBatch.from_arrays(columns, schema=INDEX)


def build_index(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (doc_id, text), written once; see ``INDEX`` for its columns.

    A null text has no terms. Documents without an id cannot be found and are left out,
    repeated rows are documents of their own, and other columns are ignored. An empty
    table has an empty index.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                if held and held + len(text) > SHARD_BYTES:
                    yield from _index_shard(shard, ids, texts)
                    shard, ids, texts, held = shard + 1, [], [], 0
                ids.append(doc_id)
                texts.append(text)
                held += len(text)
        if ids:
            yield from _index_shard(shard, ids, texts)

    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return materialize(texts.mapInArrow(index, INDEX_DDL))


def terms_of(text: Column) -> Column:
    """The different terms of a text; none if it is null."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_distinct(F.regexp_extract_all(lower, F.lit(f"({TERM})"), F.lit(1)))


class Postings:
    """One term in one shard: where its blocks end, what they can add to a score, and the blocks read so far."""

    def __init__(self, blocks: pd.DataFrame, weight: int, documents: Documents):
        self.documents, self.weight, self.data = documents, weight, blocks["data"].tolist()
        self.last = blocks["last"].to_numpy(np.int64)
        bounds = weight * documents.gain(blocks["most"].to_numpy(np.int64), blocks["shortest"].to_numpy(np.int64))
        self.most = int(bounds.max())
        # Documents after the last block get nothing.
        self.bounds = np.append(bounds, 0)
        self.docs = np.full((len(blocks), BLOCK), -1)
        self.gains = np.zeros((len(blocks), BLOCK), np.int64)

    def add(self, scores: np.ndarray, blocks: np.ndarray, low: int, high: int) -> None:
        """Add what the postings of ``blocks`` give to the documents from ``low`` to before ``high``."""
        for i in blocks[self.docs[blocks, 0] < 0]:
            values = decompress(self.data[i]).reshape(-1, 2)
            docs = np.cumsum(values[:, 0])
            self.docs[i, : len(docs)] = docs
            self.gains[i, : len(docs)] = self.weight * self.documents.gain(values[:, 1], self.documents.lengths[docs])
        docs = self.docs[blocks]
        inside = (docs >= low) & (docs < high)
        scores[docs[inside]] += self.gains[blocks][inside]


class Documents:
    """The documents of one shard and how a term's occurrences count in them."""

    def __init__(self, data: bytes, n_docs: int, n_terms: int):
        self.ids, self.lengths = np.frombuffer(data, np.int64).reshape(2, -1)
        self.n_docs, self.n_terms = n_docs, n_terms

    def gain(self, occurrences: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Saturating term frequency, less in documents longer than the mean; whole numbers, rounded down."""
        long = 10 + 90 * length * self.n_docs // self.n_terms
        return 1_000_000_000 * occurrences // (1000 * occurrences + 8 * long)

    def best(self, terms: list[Postings], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for a query of ``terms``, equal scores by id."""
        terms = sorted(terms, key=lambda term: term.most)
        reach = np.cumsum([term.most for term in terms])
        scores, best, least = np.zeros(len(self.ids), np.int64), np.array([], np.int64), 1
        for low in range(0, len(self.ids), WINDOW):
            high = min(low + WINDOW, len(self.ids))
            essential = int(np.searchsorted(reach, least))
            for term in terms[essential:]:
                first, end = np.searchsorted(term.last, [low, high - 1])
                term.add(scores, np.arange(first, min(end + 1, len(term.last))), low, high)
            found = low + np.flatnonzero(scores[low:high])
            for i in reversed(range(essential)):
                term, rest = terms[i], reach[i - 1] if i else 0
                block = np.searchsorted(term.last, found)
                hopeful = scores[found] + term.bounds[block] + rest >= least
                found, block = found[hopeful], np.unique(block[hopeful])
                term.add(scores, block[block < len(term.last)], low, high)
            best = np.concatenate([best, found[scores[found] >= least]])
            best = best[np.lexsort((self.ids[best], -scores[best]))][:k]
            least = int(scores[best[-1]]) if len(best) == k else 1
        return self.ids[best], scores[best]


def _search_batch(index: DataFrame, pairs: DataFrame, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of every shard for the queries of ``pairs`` (item_id, term, weight)."""
    queries, weights = defaultdict(list), {}
    for item_id, term, weight in pairs.collect():
        queries[item_id].append(term)
        weights[term] = weight

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        described = shard["term"].isna()
        documents = Documents(shard.loc[described, "data"].iloc[0], n_docs, n_terms)
        blocks = shard[~described].sort_values("last").groupby("term")
        lists = {term: Postings(rows, weights[term], documents) for term, rows in blocks}
        hits = [pd.DataFrame({"item_id": [], "doc_id": [], "score": []}, dtype=np.int64)]
        for item_id, terms in queries.items():
            ids, scores = documents.best([lists[term] for term in terms if term in lists], k)
            hits.append(pd.DataFrame({"item_id": item_id, "doc_id": ids, "score": scores}))
        return pd.concat(hits)

    used = index.join(pairs.select("term").distinct(), "term", "left_semi").unionByName(index.where("term IS NULL"))
    return used.groupBy("shard").applyInPandas(search, "item_id long, doc_id long, score long")


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each of ``queries`` (item_id, text): item_id, rank, doc_id and score.

    Fewer if fewer documents hold a term of the query; equal scores are ranked by
    ascending doc_id. Rows with the same item_id are one query with the terms of
    all; rows without one are left out. The queries are searched for in batches of
    some ``BATCH_TERMS`` terms, which is all that reaches the driver.
    """
    n_docs, n_terms = index.where("term IS NULL").agg(F.sum("n"), F.sum("words")).first()
    terms = queries.where(F.col("item_id").isNotNull()).select("item_id", F.explode(terms_of(F.col("text"))).alias("term"))
    held = index.join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("n").alias("held"))
    weight = F.floor(1000 * F.ln((2.0 * F.lit(n_docs) + 2) / (2.0 * F.col("held") + 1)))
    pairs = materialize(terms.distinct().join(held, "term").select("item_id", "term", weight.alias("weight")))
    batches = -(-pairs.count() // BATCH_TERMS) or 1
    batch = F.pmod(F.xxhash64("item_id"), F.lit(batches))
    hits = _search_batch(index, pairs.where(batch == 0), n_docs, n_terms, k)
    for i in range(1, batches):
        hits = hits.unionByName(_search_batch(index, pairs.where(batch == i), n_docs, n_terms, k))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stored documents that fit each benchmark item best."""
    index = build_index(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return search(index, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
