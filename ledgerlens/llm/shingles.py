"""Word shingles of whole texts as sorted 64-bit hashes, computed on Arrow's own text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of a slice (or one longer text), which bounds a task's memory; words are hashed in smaller slices,
#: since that takes some forty bytes for each of them.
SLICE_BYTES, HASHED_BYTES = 4 << 20, 1 << 20
_RANDOM = np.random.default_rng(20240229)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_PLACE = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64; kept by the worker."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, UTF-8 bytes, offsets) of consecutive texts; null texts have no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1)
        yield begin, data[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin]
        begin = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, with the index of its text; A-Z count as a-z."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # Texts lie side by side: where two words touch at a border, one ends and one starts.
    border = offsets[1:-1]
    border = border[inside[border] & inside[border + 1]]
    starts[border] = ends[border] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(offsets, starts, side="right") - 1


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text its set of five-word shingles, sorted.

    A text with fewer words is one shingle, the whole sequence; a null, empty or
    blank one has none.
    """
    for _, data, offsets in text_slices(texts, HASHED_BYTES):
        words, owner = word_hashes(data, offsets)
        count = np.bincount(owner, minlength=len(offsets) - 1)
        first = np.cumsum(count) - count
        hashes = words * _PLACE[0]
        for k in range(1, SHINGLE_WORDS):
            hashes[:-k or None] += np.where(owner[k:] == owner[:-k], words[k:] * _PLACE[k], np.uint64(0)) \
                if len(words) > k else np.uint64(0)
        hashes = mix(hashes)
        for start, n in zip(first, count):
            yield np.unique(hashes[start:start + max(n - SHINGLE_WORDS + 1, min(n, 1))])
