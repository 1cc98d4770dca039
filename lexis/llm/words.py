"""64-bit hashes of the words of many texts at once, taken from Arrow's text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b"\t\n\x0b\x0c\r "
# Every ASCII character but letters and digits; letters of other scripts are word characters.
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())
BYTES_AT_ONCE = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """The finaliser of splitmix64: every input bit changes half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_FOLDED = _BYTE_VALUES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


def in_parts(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds one row or ``BYTES_AT_ONCE`` of text at most."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + BYTES_AT_ONCE, side="right")))
            yield batch.slice(start, end - start)
            start = end


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more bound than texts).

    A word is a run of bytes other than ``separators``; null is a text without
    words. ``fold_case`` reads A-Z as a-z.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    is_word = np.ones(256, bool)
    is_word[np.frombuffer(separators, np.uint8)] = False
    inside = np.concatenate([[False], is_word[data], [False]])
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_here = inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts_here[edges] |= inside[1:-1][edges]
    ends_here[edges - 1] |= inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(int((ends - starts).max()), _MULTIPLIER)]))
    place = np.arange(len(data))
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    values = (_FOLDED if fold_case else _BYTE_VALUES)[data] * powers[np.minimum(place, len(powers) - 1)]
    values[~inside[1:-1]] = 0
    sums = np.add.reduceat(values, starts)
    return mix(sums + (ends - starts).astype(np.uint64)), first


def hash_windows(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words; windows across two texts are included."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    windows = len(words) - n + 1
    total = np.zeros(windows, np.uint64)
    for k in range(n):
        total = total * _MULTIPLIER + words[k : k + windows]
    return mix(total)
