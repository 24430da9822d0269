"""Hashes of the words and windows of many texts at once, as numpy arrays over their UTF-8 bytes.

The operators that look at every word or byte of a corpus share these helpers.
They work on blocks of a few megabytes, so a task's memory does not depend on
how many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAD = 8
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1

#: Bytes of a word under the ASCII reading of white space: space and tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
#: Turns A-Z into a-z and leaves other bytes.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


class Texts:
    """Consecutive texts: their bytes (with padding behind), and where each text starts and ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int):
        self.data, self.offsets, self.first_row = data, offsets, first_row

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def fold(self, table: np.ndarray) -> Texts:
        return Texts(table[self.data], self.offsets, self.first_row)


def small(batches: Iterable[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes``, so that what a task derives from a batch stays small."""
    for batch in batches:
        rows = max(1, len(batch) * most_bytes // max(1, batch.nbytes))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def blocks(column: pa.Array | pa.ChunkedArray, most_bytes: int = 1 << 20) -> Iterator[Texts]:
    """The column's texts in blocks of about ``most_bytes``; a longer text is a block of its own. Null counts as empty."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = pc.fill_null(chunk.cast(pa.large_binary()), b"")
        if not len(chunk):
            continue
        ends = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2] or b"", dtype=np.uint8)
        row = 0
        while row < len(chunk):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + most_bytes, side="right")) - 1)
            held = np.zeros(ends[stop] - ends[row] + PAD, dtype=np.uint8)
            held[:-PAD] = data[ends[row]:ends[stop]]
            yield Texts(held, ends[row:stop + 1] - ends[row], row)
            row = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def loads(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as little-endian integers (a view, no copy)."""
    return np.ndarray(shape=(max(0, len(data) - PAD + 1),), dtype="<u8", buffer=data, strides=(1,))


def word_spans(texts: Texts, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (a run of ``inside`` bytes within one text), and each text's first word (n + 1 entries)."""
    held = inside[texts.data]
    held[len(held) - PAD:] = False
    starts = held.copy()
    starts[1:] &= ~held[:-1]
    borders = np.unique(texts.offsets[1:-1])
    split = borders[held[borders] & held[borders - 1] & (borders > 0)]
    starts[split] = True
    begin = np.flatnonzero(starts)
    # A word ends at the first byte outside, or where the next text starts.
    gaps = np.flatnonzero(~held[1:] & held[:-1]) + 1
    stop = np.sort(np.concatenate([gaps, split])) if len(split) else gaps
    return begin, stop, np.searchsorted(begin, texts.offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span."""
    left = ends - starts
    view = loads(data)
    out = mix((view[starts] & _MASKS[np.minimum(left, 8)]) + left.astype(np.uint64) * np.uint64(_BASE))
    more, at = np.flatnonzero(left > 8), 8
    while len(more):
        part = view[starts[more] + at] & _MASKS[np.minimum(left[more] - at, 8)]
        out[more] = mix(out[more] * np.uint64(3) + part)
        at += 8
        more = more[left[more] > at]
    return out


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of every ``size`` consecutive values, built by doubling. Returns len(words) - size + 1 values."""
    if len(words) < size:
        return np.empty(0, dtype=np.uint64)
    done, out, step, block = 0, None, 1, words
    while True:
        if size & step:
            if out is None:
                out = block
            else:
                n = len(words) - done - step + 1
                out = out[:n] * np.uint64(pow(_BASE, step, 1 << 64)) + block[done:done + n]
            done += step
        if done == size:
            return mix(out[:len(words) - size + 1])
        block = block[:len(block) - step] * np.uint64(pow(_BASE, step, 1 << 64)) + block[step:]
        step *= 2


def within(first: np.ndarray, size: int) -> np.ndarray:
    """Which of the windows that start at each word end in the same text, for all starts with room before the last word."""
    total = int(first[-1])
    room = np.repeat(first[1:], np.diff(first)) - np.arange(total)
    return room[:max(0, total - size + 1)] >= size


def of_text(first: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The text that holds each word."""
    return np.searchsorted(first, places, side="right") - 1
