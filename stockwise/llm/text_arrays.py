"""Texts as numpy arrays, so that whole batches are handled without a loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Any odd multiplier works for the rolling hash: it needs an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def slices(texts: list[str], chars: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of some ``chars`` characters with the place of the first, to bound memory.

    A longer text makes a run of its own and is never cut.
    """
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > chars:
            yield first, texts[first:i]
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield first, texts[first:]


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def joined(texts: list[str], separator: str = "\n") -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by ``separator``, and where each text starts."""
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    starts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + len(separator) for p in parts], out=starts[1:])
    end = separator.encode()
    return np.frombuffer(end.join(parts) + end, np.uint8), starts


def word_spans(is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes; the last byte must not be one."""
    edge = np.flatnonzero(np.diff(is_word, prepend=False))
    return edge[::2], edge[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal spans wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), out=sums[1:], dtype=np.uint64)
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts])
