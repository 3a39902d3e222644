"""Whole columns of text as NumPy arrays: spans, span hashes and n-gram hashes.

The helpers work on the UTF-8 bytes of many rows at once, so a task spends its
time in array operations rather than in a Python loop over words.  Inputs are
cut into runs of whole rows of about :data:`RUN_BYTES`, which bounds a task's
memory whatever the Arrow batch size; only a single longer text exceeds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 21

_U = np.uint64


def byte_table(keep) -> np.ndarray:
    """A 256-entry truth table of the bytes for which ``keep`` holds."""
    return np.array([bool(keep(b)) for b in range(256)])


#: Words are runs of anything but the six ASCII white-space bytes.
NOT_SPACE = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words are runs of ASCII digits and letters and of all non-ASCII bytes.
ALPHANUMERIC = byte_table(lambda b: b >= 0x80 or chr(b).isalnum())
NOT_NEWLINE = byte_table(lambda b: b != 0x0A)
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


def text_runs(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first_row, end_row, data, offsets)`` for runs of whole rows of a text column.

    ``data[offsets[i]:offsets[i + 1]]`` are the bytes of the run's row ``i``;
    null texts are empty.
    """
    values = batch.column(column).fill_null("").cast(pa.large_binary())
    if not len(values):
        return
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(values):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def spans(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, row)`` of the maximal runs of bytes in ``keep``; none crosses a row's border."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = keep[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return start, end, np.searchsorted(offsets, start, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer (SplitMix64) that changes about half the bits for any change of input."""
    x = x + _U(0x9E3779B97F4A7C15)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BASE = 0x9E3779B97F4A7C15
_BYTE = mix(np.arange(256, dtype=_U))


def rolling(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of a polynomial over the bytes before each place, and what moves a difference of two to the origin.

    ``(total[b] - total[a]) * back[a]`` depends only on the bytes from ``a`` to ``b``.
    """
    power = np.full(len(data) + 1, _BASE, _U)
    back = np.full(len(data) + 1, pow(_BASE, -1, 1 << 64), _U)
    power[0] = back[0] = 1
    np.cumprod(power, out=power)
    total = np.zeros(len(data) + 1, _U)
    np.cumsum(np.take(_BYTE, data) * power[:-1], out=total[1:])
    return total, np.cumprod(back, out=back)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, from sums of a rolling polynomial, mixed with the length."""
    total, back = rolling(data)
    return mix(mix((total[end] - total[start]) * back[start]) + (end - start).astype(_U))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive hashes, at its first member; shorter by ``n - 1``."""
    size = max(0, len(hashes) - n + 1)
    out = np.full(size, n, dtype=_U)
    for j in range(n):
        out = mix(out ^ hashes[j : j + size])
    return out


def ngrams_at(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """What :func:`ngrams` has at the places ``at``."""
    out = np.full(len(at), n, dtype=_U)
    for j in range(n):
        out = mix(out ^ hashes[at + j])
    return out


def whole_ngrams(row: np.ndarray, n: int) -> np.ndarray:
    """Truth value per n-gram start: do all ``n`` members lie in one row?"""
    size = max(0, len(row) - n + 1)
    return row[:size] == row[n - 1 : n - 1 + size]


def counts_per_row(row: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount(row, minlength=rows).astype(np.int64)


def signed(x: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed ``bigint``."""
    return x.view(np.int64)


def repeats(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per value: is it one of its row's copies, all but one of equal values, and does it equal any other of its row?"""
    keyed = mix(hashes ^ mix(row.astype(_U)))
    order = np.argsort(keyed)
    same = np.zeros(len(keyed) + 1, dtype=bool)
    same[1:-1] = keyed[order[1:]] == keyed[order[:-1]]
    copy, other = np.zeros(len(keyed), dtype=bool), np.zeros(len(keyed), dtype=bool)
    copy[order] = same[:-1]
    other[order] = same[:-1] | same[1:]
    return copy, other


def sums_per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a small number per byte (or a truth value) over each row's bytes."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[offsets])


def lower_words(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of every word, with A-Z lower-cased; ``keep`` says which lower-cased bytes form words."""
    data = LOWER[data]
    start, end, row = spans(data, offsets, keep)
    return row, hash_spans(data, start, end)
