"""Word and shingle hashes of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Texts are hashed together up to about this many bytes; a longer text is hashed alone.
SLICE_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**64, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_EMPTY = np.zeros(0, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first row, bytes, offsets of the texts in them); null texts must have been replaced."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = texts.buffers()[2]
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for the bytes of each span, equal for equal bytes wherever they stand."""
    room = 1 << int(len(data)).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, room)[: len(data)], out=sums[1:])
    return (sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 2**64), room)[starts]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word after lower-casing A to Z, and where each text's words begin."""
    if not len(data):
        return _EMPTY, np.zeros(len(offsets), np.int64)
    in_word = ~_IS_SPACE[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    before = np.concatenate(([False], in_word[:-1])) & ~breaks[:-1]
    after = np.concatenate((in_word[1:], [False])) & ~breaks[1:]
    starts, ends = np.flatnonzero(in_word & ~before), np.flatnonzero(in_word & ~after) + 1
    return mix(span_hashes(_LOWER[data], starts, ends) + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text its distinct five-word shingles as sorted hashes.

    A text with fewer words has one shingle, all its words; without words, none.
    """
    for _, data, offsets in text_slices(texts):
        words, bounds = word_hashes(data, offsets)
        runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for at in range(SHINGLE_WORDS):
            runs = runs * np.uint64(_BASE) + words[at : at + len(runs)]
        runs = mix(runs)
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(runs[start : end - SHINGLE_WORDS + 1])
            elif end > start:
                whole = np.array([end - start], np.uint64)
                for at in range(start, end):
                    whole = mix(whole * np.uint64(3) + words[at : at + 1])
                yield whole
            else:
                yield _EMPTY
