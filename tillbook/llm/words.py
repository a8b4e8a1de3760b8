"""Word and shingle hashes of many texts at once, in numpy.

Words are runs of bytes other than white space; ASCII letters are compared in
lower case. A word's hash is a polynomial over its UTF-8 bytes, taken from
running sums over the whole buffer, so no Python loop visits words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTER = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Word hashes of a run of texts; text ``i`` owns ``rows[i]:rows[i + 1]``.

    ``starts`` and ``ends`` are the words' byte positions in ``data``.
    """

    data: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hash the words of texts laid end to end in ``data`` (UTF-8 bytes)."""
    n = len(data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(data, none.astype(np.uint64), np.zeros(len(offsets), np.int64), none, none)
    space = _SPACE[data]
    first = np.ones(n, dtype=bool)
    first[1:] = space[:-1]
    last = np.ones(n, dtype=bool)
    last[:-1] = space[1:]
    first[offsets[:-1][offsets[:-1] < n]] = True
    last[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(first & ~space)
    ends = np.flatnonzero(last & ~space) + 1
    power, inverse = _power_tables(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_LETTER[data] * power[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(data, hashes, np.searchsorted(starts, offsets), starts, ends)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's range in them.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    counts = np.diff(words.rows)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    rows = np.concatenate([[0], np.cumsum(made)])
    at = np.repeat(words.rows[:-1] - rows[:-1], made) + np.arange(rows[-1])
    end = np.repeat(words.rows[1:], made)
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + padded[at + i] * (at + i < end)
    return mix(total), rows


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column; nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def in_chunks(
    batch: pa.RecordBatch, text_col: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``chunk_bytes`` of text.

    Yields ``(rows, data, offsets)``: the slice of the batch and its texts'
    bytes. A longer text forms a run of its own.
    """
    if batch.num_rows == 0:
        return
    data, offsets = text_buffers(batch.column(text_col))
    begin = 0
    while begin < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[begin] + chunk_bytes, side="right")) - 1
        stop = min(max(stop, begin + 1), batch.num_rows)
        yield (
            batch.slice(begin, stop - begin),
            data[offsets[begin] : offsets[stop]],
            offsets[begin : stop + 1] - offsets[begin],
        )
        begin = stop


def distinct_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles in order, their counts, and the texts' ranges."""
    found, rows = shingles(hash_words(data, offsets))
    if len(found) == 0:
        return found, np.zeros(0, np.int64), rows
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(found)))
    return found[at], counts, np.searchsorted(row[at], np.arange(len(rows)))
