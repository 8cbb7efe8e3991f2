"""Word hashing over whole Arrow batches of text.

A batch's texts are one run of UTF-8 bytes, so words can be found and hashed
for all documents at once with array operations.  A word class is a table of
256 flags that says which bytes belong to words; bytes of 0x80 and more stand
for non-ASCII characters and can only be in or out as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text at once; the arrays made from them take about fifty times as much.
SLICE_BYTES = 1 << 18

_rng = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

#: Digits, lower-case ASCII letters and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer text comes."""

    forward = np.ones(1, dtype=np.uint64)
    backward = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.forward) < n:
            size = max(n, SLICE_BYTES)
            for name, base in (("forward", _BASE), ("backward", _BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.forward, cls.backward


def text_slices(texts: pa.Array, size: int = SLICE_BYTES, most: int | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an array of texts into runs with about ``size`` bytes, and at most ``most`` texts, each.

    Yields (first text, text after the last, text bytes, text bounds); text i
    of the run has the bytes from bounds[i] to bounds[i + 1].  Nulls have none.
    A single longer text is a run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        last = min(last, first + (most or len(texts)))
        yield first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First bytes and ends of all words, and each text's bounds in that list.

    ``inside`` flags the bytes that belong to words.  No word crosses two texts.
    """
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    edge[1:-1] |= ~inside[:-1] | ~inside[1:]
    starts = np.flatnonzero(inside & edge[:-1])
    ends = np.flatnonzero(inside & edge[1:]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end."""
    forward, backward = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * forward[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * backward[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, bounds: np.ndarray, word_class: np.ndarray,
                lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and each text's bounds in that list."""
    if lower:
        data = LOWER[data]
    starts, ends, words = word_spans(data, bounds, word_class[data])
    return span_hashes(data, starts, ends), words


def shingle_hashes(hashes: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of ``size`` words, and each text's bounds in that list.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    lengths = np.diff(words)
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(bounds[-1]) + np.repeat(words[:-1] - bounds[:-1], counts)
    ends = np.repeat(words[1:], counts)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    out = np.zeros(len(first), dtype=np.uint64)
    for k in range(size):
        out += np.where(first + k < ends, padded[first + k] * _PLACES[k], _PLACES[63 - k])
    return mix(out), bounds


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words of one text; for long runs, as the time doesn't depend on ``size``."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, dtype=np.uint64)
    forward, backward = _Powers.upto(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * forward[:n], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * backward[:n - size + 1])


def distinct_shingles(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: each text's sorted distinct shingle hashes, and the texts' bounds in that list."""
    for _, _, data, bounds in text_slices(texts):
        shingles, at = shingle_hashes(*word_hashes(data, bounds, NOT_BLANK), size)
        sets = [np.unique(shingles[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
        yield np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets])])
