"""Vectorised word scanning over Arrow string columns, for use inside Spark tasks.

Texts are split into words by byte class, and every word gets a 64-bit hash,
without a Python loop over words or documents.  All separators the callers use
are ASCII, so splitting UTF-8 bytes gives the same words as splitting code
points.  Work proceeds over slices of whole texts of a bounded number of bytes,
so the memory of a task does not depend on the size of an Arrow batch; only a
single text longer than the bound is held whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
LONG_WORD = 64

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """Boolean table over byte values: True for the bytes of the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Words are runs of anything but space, tab, LF, VT, FF and CR.
WHITE_SPACE = separators((0x20, 0x20), (0x09, 0x0D))
# Words are runs of ASCII digits, lower-case ASCII letters and non-ASCII characters.
NON_WORD = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


_LOWER = bytes(range(256)).lower()


@dataclass
class Texts:
    """Consecutive texts of a column as raw bytes: text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice of texts, in order: byte span, index of the text, hash."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of whole texts of at most ``max_bytes`` (one text at least).

    A null text counts as an empty one.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), n)
        part = offsets[start:stop + 1]
        yield Texts(start, data[part[0]:part[-1]], part - part[0])
        start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    out = values ^ (values >> np.uint64(32))
    out *= _STEP
    out ^= out >> np.uint64(32)
    out *= _STEP
    out ^= out >> np.uint64(32)
    return out


def _unused_bits(lengths: np.ndarray) -> np.ndarray:
    """Bits of an eight-byte load that lie past the end of a word with so many bytes left."""
    return ((8 - np.minimum(lengths, 8)) << 3).astype(np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words from eight-byte loads; words of over ``LONG_WORD`` bytes are digested one by one."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    loads = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    out = mix((loads[starts] << _unused_bits(lengths)) + lengths.astype(np.uint64))
    at, more = 8, np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD))
    while len(more):
        out[more] = mix((loads[starts[more] + at] << _unused_bits(lengths[more] - at)) + out[more] * _BASE)
        at += 8
        more = more[lengths[more] > at]
    for i in np.flatnonzero(lengths > LONG_WORD):
        digest = hashlib.blake2b(data[starts[i]:starts[i] + lengths[i]], digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def scan_words(texts: Texts, is_separator: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts: maximal runs of non-separator bytes within one text.

    With ``lower``, A-Z count as a-z.
    """
    raw = texts.data.tobytes()
    if lower:
        raw = raw.translate(_LOWER)
    data, n = np.frombuffer(raw, np.uint8), len(raw)
    inside = np.frombuffer(raw.translate((~is_separator).tobytes()), bool)
    row_starts = texts.offsets[:-1][texts.offsets[:-1] < n]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[row_starts] = inside[row_starts]
    finishes[:-1] &= ~inside[1:]
    finishes[row_starts[1:] - 1] = inside[row_starts[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    per_text = np.diff(np.searchsorted(starts, texts.offsets))
    rows = np.repeat(np.arange(len(texts)), per_text)
    return Words(starts, ends, rows, span_hashes(data, starts, ends - starts))


def counts_per_row(rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, minlength=n).astype(np.int64)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words of one text, and their first word's index."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = words.hashes[:n].copy()
    for k in range(1, size):
        joined *= _BASE
        joined += words.hashes[k:n + k]
    first = np.flatnonzero(words.rows[:n] == words.rows[size - 1:])
    return mix(joined[first]), first


def over_slices(column: pa.Array, fields: list[str], measure) -> pa.StructArray:
    """Apply ``measure`` (texts to one array per field) slice by slice and join the results."""
    parts = [measure(texts) for texts in text_slices(column)]
    arrays = [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in range(len(fields))]
    return pa.StructArray.from_arrays([pa.array(a) for a in arrays], names=fields)


def sums_per_text(values: np.ndarray, texts: Texts) -> np.ndarray:
    """Sum of a value per byte over each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[texts.offsets[1:]] - total[texts.offsets[:-1]]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(keys, np.unique(twice)) if len(twice) else np.zeros(len(keys), bool)
