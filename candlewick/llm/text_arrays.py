"""Texts as flat byte arrays: words, spans and hashes for whole batches at once.

The helpers run inside Spark tasks on Arrow batches. They hold some 100 bytes
of working memory for each byte of text, so batches are cut into slices of
about a megabyte first; a single longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def slices(batches: Iterable[pa.RecordBatch], text_column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(size, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the n + 1 places where they meet; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z lower-cased, all other bytes as they are."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def _word_bytes() -> np.ndarray:
    """Which bytes belong to words: digits, ASCII letters and everything beyond ASCII."""
    table = np.zeros(256, bool)
    for first, last in ((48, 57), (65, 90), (97, 122), (128, 255)):
        table[first: last + 1] = True
    return table


WORD_BYTES = _word_bytes()


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; a word never crosses texts."""
    inside = WORD_BYTES[data]
    fresh = np.zeros(len(data) + 1, bool)  # a text begins here
    fresh[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | fresh[:-1]))
    ends = np.flatnonzero(inside & (~after | fresh[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits can be used."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


class SpanHasher:
    """64-bit hashes of any spans of one byte array, from prefix sums."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _ODD)
        powers[0] = 1
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * np.cumprod(powers)[:-1], out=self.sums[1:])
        powers = np.full(len(data) + 1, _ODD_INVERSE)
        powers[0] = 1
        self.back = np.cumprod(powers)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that :class:`SpanHasher` gives these words."""
    data, offsets = flat_bytes(pa.array(words, pa.string()))
    return SpanHasher(data)(offsets[:-1], offsets[1:])
