"""Words, lines and n-grams of whole Arrow text columns as numpy arrays.

The functions work on the UTF-8 bytes of many documents at once, so a task
touches every byte a fixed number of times and never builds a Python string.
A column is handed out in slices of some hundred kilobytes, which bounds the memory
of a task whatever the batch size; a single longer document is one slice.

A word is a run of bytes other than ASCII white space (tab to carriage return
and space). Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 400_000
# Rows of a slice; a document's number in its slice shares a 64-bit sort key
# with the upper 50 bits of a hash.
SLICE_ROWS = 1 << 14
OWNER_SHIFT = np.uint64(50)
HASH_SHIFT = np.uint64(14)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


class TextSlice(NamedTuple):
    """Documents ``first`` to ``last`` of a column: their bytes, end to end,
    and where each begins (one more entry than documents)."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of at most ``most_bytes``, or one document."""
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, values = column.buffers()
    bounds = np.frombuffer(ends, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS - 1, len(column))
        yield TextSlice(first, last, data[bounds[first]:bounds[last]],
                        bounds[first:last + 1] - bounds[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    z = values.astype(np.uint64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
LOWER_CODES = BYTE_CODES[LOWER]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64, at least ``length`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table, dtype=np.uint64)
        if length > 4 * SLICE_BYTES:  # one very long document: do not keep its table
            del _powers[base]
    return table[:length]


def run_hasher(values: np.ndarray):
    """A function of the starts and ends of runs of 64-bit ``values`` that gives
    a 64-bit hash of each run, the same wherever the run lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_ODD, len(values)), out=sums[1:], dtype=np.uint64)
    shift_back = _power_table(_INVERSE, len(values) + 1)
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * shift_back[starts])


def span_hasher(data: np.ndarray, codes: np.ndarray = BYTE_CODES):
    """``run_hasher`` for the bytes of a text."""
    return run_hasher(codes[data])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """64-bit hash of the bytes of each span."""
    return span_hasher(data, codes)(starts, ends)


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values from each bound to the next; empty ranges give 0."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:], dtype=total.dtype)
    return total[bounds[1:]] - total[bounds[:-1]]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of the first word of each
    document (one more entry than documents)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def line_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each line (split at newlines, which are left out) and
    the number of the first line of each document; an empty document has one
    empty line."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([bounds[1:], breaks]), kind="stable")
    per_doc = np.diff(np.searchsorted(breaks, bounds)) + 1
    return starts, ends, np.concatenate([[0], np.cumsum(per_doc)])


def owners(first: np.ndarray) -> np.ndarray:
    """Document number of each word or line."""
    counts = np.diff(first)
    return np.repeat(np.arange(len(counts)), counts)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Place of the first word and hash of every run of ``size`` words that
    lies within one document."""
    room = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    at = np.flatnonzero(room >= size)
    return at, _joined(hashes, at, size)


def _joined(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    mixed = np.full(len(at), size, np.uint64)
    for step in range(size):
        mixed = mixed * np.uint64(_ODD) + hashes[at + step]
    return mix(mixed)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each document, A-Z in lower case.

    Returns the shingles as 50-bit hashes, ascending within a document, and
    the number of the first one of each document. A document with fewer than
    ``size`` words has its whole word sequence as one shingle, one without
    words has none.
    """
    starts, ends, first = word_spans(data, bounds)
    hashes = span_hashes(data, starts, ends, LOWER_CODES)
    counts = np.diff(first)
    at, found = windows(hashes, first, size)
    doc = owners(first)[at]
    for short in range(1, size):
        lone = np.flatnonzero(counts == short)
        if len(lone):
            found = np.concatenate([found, _joined(hashes, first[lone], short)])
            doc = np.concatenate([doc, lone])
    keys = np.sort((doc.astype(np.uint64) << OWNER_SHIFT) | (found >> HASH_SHIFT))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    ids = np.arange(len(bounds), dtype=np.uint64) << OWNER_SHIFT
    return keys & np.uint64((1 << 50) - 1), np.searchsorted(keys, ids)


def repeats(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether an equal one comes earlier in its document, and
    whether its document has an equal one at all."""
    keys = (doc.astype(np.uint64) << OWNER_SHIFT) | (hashes >> HASH_SHIFT)
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    later, shared = np.empty(len(keys), bool), np.empty(len(keys), bool)
    later[order] = same[:-1]
    shared[order] = same[:-1] | same[1:]
    return later, shared
