"""Packing tokenised documents into sequences of fixed length with little waste.

Best-two-fit: a sequence is filled greedily with the longest pieces that fit;
then its smallest piece gives way to two unpacked pieces if they fill the gap
that it leaves more tightly. Only lengths take part, in shards of bounded size
that are packed independently, so no task sees more than its shard.
"""

from __future__ import annotations

import base64
import json
import math
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.session import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SHARD_PIECES = 50_000
# Text per shard when its tokens are moved too, some 4 million of them.
SHARD_CHARS = 16 << 20

# Splits text before byte-pair merging, as the published vocabulary of 50,256 byte-level tokens expects.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from a file of base64 tokens and ranks.

    The JSON file of the same name beside it lists the added tokens, which are
    matched as a whole wherever a text holds them.
    """
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    with open(f"{os.path.splitext(path)[0]}.json", encoding="utf-8") as f:
        added = {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_pieces(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most ``limit`` tokens: doc_id, piece, start, length, ids_crc32 (and ids).

    Each document ends with an end-of-document token, so a null or empty text has
    one token. A longer document is cut into full pieces, of which the first may
    be shorter. The checksum covers the ids as little-endian unsigned 32-bit numbers.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_tokenizer(tokenizer)
        for frame in frames:
            rows = []
            for doc_id, text in frame.itertuples(index=False):
                ids = array("I", encoding.encode(text, allowed_special="all"))
                ids.append(END_OF_DOCUMENT)
                cuts = [0, *range(len(ids) % limit or limit, len(ids) + 1, limit)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[a:b]
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(part.tobytes())) + ((part.tolist(),) if with_ids else ()))
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(split, schema)


def best_two_fit(lengths: list[int], limit: int) -> list[list[int]]:
    """Sequences as lists of positions in ``lengths``, each of at most ``limit`` in all."""
    waiting: list[list[int]] = [[] for _ in range(limit + 1)]
    for i in range(len(lengths) - 1, -1, -1):
        waiting[lengths[i]].append(i)
    sizes = sum(1 << n for n in range(1, limit + 1) if waiting[n])  # bit n: a piece of n tokens waits

    def longest(room: int) -> int:
        return (sizes & ((2 << room) - 1)).bit_length() - 1 if room > 0 else -1

    def take(n: int) -> int:
        nonlocal sizes
        i = waiting[n].pop()
        if not waiting[n]:
            sizes ^= 1 << n
        return i

    def tightest_pair(room: int, above: int) -> tuple[int, int] | None:
        """Two waiting lengths with the largest sum that is over ``above`` and at most ``room``."""
        best, a = None, longest(room - 1)
        while a > 0 and 2 * a > above:
            b = longest(min(a, room - a))
            if b == a and len(waiting[a]) < 2:
                b = longest(a - 1)
            if b > 0 and a + b > above:
                best, above = (a, b), a + b
                if above == room:
                    break
            a = longest(a - 1)
        return best

    sequences = []
    while sizes:
        members, room = [], limit
        while (n := longest(room)) > 0:
            members.append(take(n))
            room -= n
        smallest = lengths[members[-1]]
        if room and len(members) > 1 and (pair := tightest_pair(room + smallest, smallest)):
            out = members.pop()
            members += [take(pair[0]), take(pair[1])]
            waiting[smallest].append(out)
            sizes |= 1 << smallest
        sequences.append(members)
    return sequences


def pack_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``pieces`` (with a column length) plus sequence_id and offset, its place in that sequence.

    Offsets run from 0 without gaps. Pieces are dealt to shards of about
    ``shard_pieces``; a shard wastes at most the end of its last sequences.
    """
    shards = max(1, math.ceil(pieces.count() / shard_pieces))
    order = list(pieces.columns)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        held = [f for f in frames if len(f)]
        if not held:
            return
        # Sorted, so that a rerun of a lost task packs alike.
        shard = pd.concat(held).sort_values(order, ignore_index=True)
        lengths = shard["length"].tolist()
        sequence, offset = [0] * len(lengths), [0] * len(lengths)
        for k, members in enumerate(best_two_fit(lengths, limit)):
            at = 0
            for i in members:
                sequence[i], offset[i] = k, at
                at += lengths[i]
        first = TaskContext.get().partitionId() << 32
        yield shard.assign(sequence_id=[first + k for k in sequence], offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.repartition(shards, F.xxhash64(*order))
    return dealt.mapInPandas(pack, f"{schema}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Training sequences: sequence_id, length, doc_ids (in order) and ids, the tokens.

    The tokens are shuffled once, to shards that a task packs and writes as a whole.
    An empty table has no sequences; null and empty texts are packed as one token.
    """
    chars = docs.agg(F.sum(F.char_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(chars / SHARD_CHARS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held = [b for b in batches if b.num_rows]
        if not held:
            return
        # Sorted, so that a rerun of a lost task packs alike.
        shard = pa.Table.from_batches(held).sort_by([(c, "ascending") for c in ("doc_id", "piece", "ids_crc32")])
        lengths = shard["length"].to_numpy()
        sequences = best_two_fit(lengths.tolist(), limit)
        order = np.concatenate(sequences)
        placed, ends = shard.take(order), np.cumsum([0, *map(len, sequences)])
        tokens = np.concatenate(([0], np.cumsum(lengths[order])))[ends]
        lists = lambda offsets, values: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.combine_chunks())
        ids = pa.chunked_array([c.flatten() for c in placed["ids"].chunks], pa.int32())
        columns = {
            "sequence_id": pa.array((TaskContext.get().partitionId() << 32) + np.arange(len(sequences))),
            "length": pa.array(np.diff(tokens)),
            "doc_ids": lists(ends, placed["doc_id"]),
            "ids": lists(tokens, ids),
        }
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    pieces = token_pieces(docs, tokenizer, limit, with_ids=True).repartition(shards, "doc_id", "piece", "ids_crc32")
    return pieces.mapInArrow(pack, "sequence_id long, length long, doc_ids array<long>, ids array<int>")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of all stored documents lies in the packed sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_pieces(materialize(token_pieces(docs, tokenizer)))
