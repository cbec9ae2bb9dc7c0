"""Array code shared by the text jobs: words and their hashes straight from
the byte buffer of an Arrow string column, without a Python object per word.

All hashes are 64-bit and deterministic across workers and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text handled at once by the array code: temporary arrays take about 40 bytes
# per text byte.  A single longer text is handled whole, alone.
CHUNK_BYTES = 2 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_POWER = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(4096, _POWER, dtype=np.uint64), dtype=np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Boolean table over byte values: True inside any of the given ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Everything but space, tab, line feed, vertical tab, form feed and return.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
# ASCII letters and digits, and every character outside ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(length: int) -> np.ndarray:
    global _POWERS
    if length > len(_POWERS):
        _POWERS = np.cumprod(np.full(2 * length, _POWER, dtype=np.uint64), dtype=np.uint64)
    return _POWERS


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and the n+1 offsets of
    its rows in them.  A null has no bytes."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most `limit` text bytes, or one row."""
    _, offsets = text_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and length of every word: a longest run of word bytes in a row."""
    inside = word_bytes[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    opens[first] = inside[first]
    closes = inside
    closes[:-1] &= ~inside[1:] | opens[1:]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1 - starts


def hash_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all rows in order, A-Z counted as a-z, and the
    n+1 offsets of the rows among the words."""
    starts, lengths = find_words(data, offsets, word_bytes)
    rows = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), rows
    codes = BYTE_CODES.copy()
    codes[0x41:0x5B] = codes[0x61:0x7B]
    heads = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(heads, lengths)
    values = codes[data[place + np.repeat(starts, lengths)]] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, heads)), rows


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` consecutive words beginning at each word; the last
    size-1 words begin none."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= _POWER
        total += words[k:k + n]
    return mix(total + np.uint64(size))
