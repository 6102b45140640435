"""Text batches as flat numpy arrays, shared by the operators that run in tasks.

A column of texts arrives in Arrow batches. `text_runs` cuts each batch into
runs of about a megabyte and exposes the UTF-8 bytes of a run as one array with
the start of every text, so that words and hashes of thousands of texts come
from a few array operations. Nothing is shortened: a text longer than a run
forms a run of its own.

Words are runs of bytes other than 0x20 and 0x09 to 0x0D; A-Z count as a-z
unless told otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20  # arrays over a run take up to a hundred times this

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass
class TextRun:
    """Texts `first` to `first + len(starts) - 1` of a batch: text i is data[starts[i]:ends[i]]."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def text_runs(column: pa.Array | pa.ChunkedArray, run_bytes: int = RUN_BYTES) -> Iterator[TextRun]:
    """Cut a string column into runs of about `run_bytes`; a null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        base = offsets[first]
        yield TextRun(first, data[base : offsets[last]], offsets[first:last] - base, offsets[first + 1 : last + 1] - base)
        first = last


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit value per byte; with `fold_case`, the same for A-Z as for a-z."""
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


class _Powers:
    """Powers of a 64-bit odd multiplier, extended when a longer run needs them."""

    def __init__(self, base: np.uint64):
        self.base = base
        self.values = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            factors = np.full(n + n // 4, self.base, np.uint64)
            factors[0] = 1
            with np.errstate(over="ignore"):
                self.values = np.cumprod(factors, dtype=np.uint64)
        return self.values[:n]


_powers, _inverse_powers = _Powers(_MULTIPLIER), _Powers(_INVERSE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of a run: byte positions, a 64-bit hash each, and the first word of every text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one longer than the texts; words of text i are first[i]:first[i + 1]

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(run: TextRun, fold_case: bool = True) -> Words:
    data = run.data
    inside = np.empty(len(data) + 1, bool)
    inside[-1] = False
    np.logical_not((data == 32) | ((data >= 9) & (data <= 13)), out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    cuts = run.starts[run.starts < len(data)]
    begins[cuts] = inside[cuts]
    stops = ~inside[1:]
    stops[cuts[cuts > 0] - 1] = True
    stops &= inside[:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    if len(starts):
        with np.errstate(over="ignore"):
            terms = _byte_values(fold_case)[data] * _powers.upto(len(data))
            bounds = np.stack([starts, ends], axis=1).ravel()
            if bounds[-1] == len(data):
                bounds = bounds[:-1]
            hashes = mix(np.add.reduceat(terms, bounds)[::2] * _inverse_powers.upto(len(data))[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    first = np.append(np.searchsorted(starts, run.starts), len(starts))
    # An empty text between others starts where the next text's words start.
    return Words(starts, ends, hashes, first)
