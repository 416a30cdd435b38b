"""Encoding texts with a SentencePiece vocabulary by matching all pieces at once.

A batch's different words are joined into one text, whose suffixes are sorted. Two
binary searches per vocabulary piece give the range of suffixes that start with it,
so every occurrence of every piece becomes an edge between two positions. Edges
sorted by position are then relaxed: an edge extends the encoding that ends where
it starts, if byte-pair merging would leave both pieces side by side. Exactly one
edge per position does, and the last ones spell the encoding.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain, pairwise
from math import inf

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.text_arrays import slices

SPACE = "▁"
# Spaces only start pieces, so nothing merges across the end of a word.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Words whose encoding a task remembers between batches, some 100 MB, and pairs of tokens, as much again.
KNOWN_WORDS, KNOWN_PAIRS = 400_000, 1_000_000


class PieceModel:
    """The pieces of a byte-pair SentencePiece model with byte fallback.

    A token is the number of a piece or, above those, of a character without a
    piece. Every character of a piece has a piece of its own.
    """

    def __init__(self, path: str):
        self.processor = sp = sentencepiece.SentencePieceProcessor(model_file=path)
        special = lambda i: sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i)
        self.text = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        self.ids = {t: i for i, t in enumerate(self.text) if not special(i)}
        # Merges with the lowest cost come first.
        self.cost = {t: -sp.get_score(i) for t, i in self.ids.items()}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # What each id stands for in a decoded text.
        self.spelled = [t.encode() for t in self.text]
        for byte, i in enumerate(self.bytes):
            self.spelled[i] = bytes([byte])
        self.lengths = np.array([len(t) for t in self.text])
        self.longest = max(map(len, self.ids))
        pieces = sorted(self.ids)
        self.sorted = np.array(pieces)
        self.sorted_ids = np.array([self.ids[t] for t in pieces])
        # The last text of the same width that starts with the piece.
        self.after = np.array([t.ljust(self.longest, "\U0010ffff") for t in pieces])
        self.known: dict[str, list[int]] = {}
        self.pairs: dict[int, bool] = {}

    def _stays(self, left: str, right: str) -> bool:
        """Whether merging the characters of ``left`` and ``right`` ends with just these two pieces."""
        parts, cost = [*left, *right], self.cost.get
        costs = [cost(a + b, inf) for a, b in pairwise(parts)]
        while costs and (least := min(costs)) < inf:
            i = costs.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            # Only the merged part has new neighbours.
            if i:
                costs[i - 1] = cost(parts[i - 1] + parts[i], inf)
            if i < len(costs):
                costs[i] = cost(parts[i] + parts[i + 1], inf)
        return parts == ([left, right] if left else [right])

    def stay(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """``_stays`` for every pair of tokens; a token of -1 before a piece stands for nothing."""
        size = len(self.text)
        pairs, of = np.unique((before + 1) * size + pieces, return_inverse=True)
        pairs = pairs.tolist()
        for pair in pairs:
            if pair not in self.pairs:
                left, right = pair // size - 1, pair % size
                name = "" if left < 0 else self.text[left] if left < size else chr(left - size)
                self.pairs[pair] = self._stays(name, self.text[right])
        return np.array([self.pairs[p] for p in pairs], bool)[of]

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence of every piece in a text, from its sorted suffixes."""
        padded = np.append(codes, np.zeros(self.longest, np.uint32))
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.longest)[: len(codes)]
        suffixes = np.ascontiguousarray(windows).view(f"U{self.longest}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.sorted)
        found = np.searchsorted(suffixes, self.after, "right") - low
        places = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
        return order[places], np.repeat(self.sorted_ids, found)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word, found together.

        No merge crosses a place that lies inside no occurrence of a piece, so words
        fall into parts there. All parts are relaxed at once, edge by edge in the
        order of their ends, and then read backwards.
        """
        codes = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
        size, places = len(self.text), len(codes) + 1
        starts, pieces = self.occurrences(codes)
        ends = starts + self.lengths[pieces]
        inside = np.cumsum(np.bincount(starts + 1, minlength=places) - np.bincount(ends, minlength=places)) > 0
        part = np.maximum.accumulate(np.where(inside, 0, np.arange(places)))
        depth = ends - part[starts]
        by_depth = np.argsort(depth, kind="stable")
        starts, ends, pieces = starts[by_depth], ends[by_depth], pieces[by_depth]
        levels = np.flatnonzero(np.diff(depth[by_depth], prepend=-1, append=-1)).tolist()
        # The token that ends at each place; a character without a piece stands for itself.
        last = np.append(0, codes.astype(np.int64) + size)
        reached = np.ones(places, bool)
        reached[ends] = False
        if len(self.pairs) > KNOWN_PAIRS:
            self.pairs.clear()
        for low, high in zip(levels, levels[1:]):
            start, end, piece = starts[low:high], ends[low:high], pieces[low:high]
            begins = ~inside[start]
            fits = np.flatnonzero(begins | reached[start])
            fits = fits[self.stay(np.where(begins, -1, last[start])[fits], piece[fits])]
            last[end[fits]] = piece[fits]
            reached[end[fits]] = True
        taken, at = np.zeros(places, bool), np.flatnonzero(~inside)[1:]
        while len(at):
            taken[at] = True
            tokens = last[at]
            at = at - np.where(tokens < size, self.lengths[np.minimum(tokens, size - 1)], 1)
            at = at[inside[at]]
        tokens = last[taken].tolist()
        stops = np.cumsum(taken)[np.cumsum([len(w) + 1 for w in words])].tolist()
        return [self._with_bytes(tokens[a : b - 1]) for a, b in zip([0, *stops], stops)]

    def _with_bytes(self, tokens: list[int]) -> list[int]:
        """``tokens`` with characters that have no piece spelled in UTF-8."""
        size = len(self.text)
        if max(tokens, default=0) < size:
            return tokens
        spelled = ([t] if t < size else [self.bytes[b] for b in chr(t - size).encode("utf-8", "surrogatepass")] for t in tokens)
        return [i for ids in spelled for i in ids]

    def encode(self, texts: list[str]) -> list[list[int]]:
        words = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        different = list(dict.fromkeys(w for ws in words for w in ws if w not in self.known))
        if different:
            self.known.update(zip(different, self.encode_words(different)))
        return [list(chain.from_iterable(map(self.known.__getitem__, ws))) for ws in words]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that stand for one character are put together again."""
        data = b"".join(map(self.spelled.__getitem__, ids))
        return data.decode("utf-8", "surrogatepass").replace(SPACE, " ")[1:]


@cache
def load_model(path: str) -> PieceModel:
    """The model at ``path``, read once per process."""
    return PieceModel(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """One row per document: doc_id, ids and round_trip, whether decoding gives the text back.

    A null text counts as empty and has no ids. Only a text that holds the space
    mark U+2581 itself does not come back. Other columns are ignored.
    """

    def encode(texts: pd.Series) -> pd.DataFrame:
        pieces, rows = load_model(model), []
        for _, part in slices(texts.tolist()):
            rows += [(ids, pieces.decode(ids) == text) for text, ids in zip(part, pieces.encode(part))]
        return pd.DataFrame(rows, columns=["ids", "round_trip"])

    found = F.pandas_udf(encode, "ids array<int>, round_trip boolean")(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents as piece ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), model)
