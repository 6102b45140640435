"""Finding benchmark passages in documents, also with small edits.

Texts are compared by their letters and digits only (A-Z as a-z), so line
breaks, blanks and punctuation don't matter. Benchmark items are cut into
overlapping passages. A passage of m characters that stands in a document with
at most e edits shares at least m + 1 - q(e + 1) of its q-grams with it, on
diagonals (position in the document minus position in the passage) that differ
by e at most. Shared q-grams are therefore counted per passage in overlapping
bands of diagonals. Only bands that reach the bound are aligned, within the
band, and only alignments within the edit budget are reported.

The benchmark goes to every task as long as its text is below a size limit;
a larger one is searched for in several parts. Documents are searched whole.
Null and empty texts hold nothing; items without letters or digits are not
searched for, and neither are items shorter than a minimum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.llm.texts import TextRun, text_runs

Q = 8
WINDOW = 96  # characters of a passage
EDITS = 0.08  # allowed edits per character
MIN_LENGTH = 40
PART_BYTES = 16 << 20
_FILTER_BITS = 22


def _letters() -> np.ndarray:
    """What each byte counts as; 0: left out. Bytes of non-ASCII characters stand for themselves."""
    table = np.zeros(256, np.uint8)
    for b in [*range(48, 58), *range(97, 123), *range(128, 256)]:
        table[b] = b
    table[65:91] = table[97:123]
    return table


_LETTERS = _letters()


def compact(run: TextRun) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(letters, their positions in the run, first letter of every text and the end)."""
    letters = _LETTERS[run.data]
    at = np.flatnonzero(letters)
    return letters[at], at, np.append(np.searchsorted(at, run.starts), len(at))


def gram_hashes(letters: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q characters from each position on; Q is a power of two."""
    values, width = letters.astype(np.uint64) + np.uint64(1), 1
    with np.errstate(over="ignore"):
        while width < Q and len(values) > width:
            values = values[:-width] * np.uint64(0x9E3779B97F4A7C15) + values[width:]
            values ^= values >> np.uint64(29)
            width *= 2
    return values if width == Q else values[:0]


@dataclass
class Passages:
    """Passages of benchmark items and the index of their q-grams."""

    items: np.ndarray
    letters: np.ndarray  # one row each, zero-padded
    lengths: np.ndarray
    grams: np.ndarray  # ascending hashes
    owners: np.ndarray
    offsets: np.ndarray
    seen: np.ndarray  # which hash prefixes occur

    @property
    def budgets(self) -> np.ndarray:
        return (self.lengths * EDITS).astype(int)

    @property
    def bounds(self) -> np.ndarray:
        """Shared q-grams that a passage within its edit budget has at least."""
        return np.maximum(self.lengths + 1 - Q * (self.budgets + 1), 1)


def index_passages(items: list[int], texts: list[str | None]) -> Passages:
    """Cut items into passages of WINDOW characters, each half overlapping the next."""
    owners, rows = [], []
    for run in text_runs(pa.array(texts, pa.string()), 1 << 30):
        letters, _, first = compact(run)
        for item, start, end in zip(items[run.first :], first[:-1].tolist(), first[1:].tolist()):
            if end - start < MIN_LENGTH:
                continue
            last = max(end - WINDOW, start)
            for at in sorted({*range(start, last, WINDOW // 2), last}):
                owners.append(item)
                rows.append(letters[at : min(at + WINDOW, end)])
    matrix = np.zeros((len(rows), WINDOW), np.uint8)
    for i, row in enumerate(rows):
        matrix[i, : len(row)] = row
    hashes = [gram_hashes(row) for row in rows]
    grams = np.concatenate([np.zeros(0, np.uint64), *hashes])
    owner = np.repeat(np.arange(len(rows)), [len(h) for h in hashes])
    offset = np.concatenate([np.zeros(0, int), *[np.arange(len(h)) for h in hashes]])
    order = np.argsort(grams, kind="stable")
    seen = np.zeros(1 << _FILTER_BITS, bool)
    seen[grams >> np.uint64(64 - _FILTER_BITS)] = True
    return Passages(np.array(owners, np.int64), matrix, np.array([len(r) for r in rows], int), grams[order], owner[order], offset[order], seen)


def _bands(passages: Passages, letters: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, passage, lowest diagonal) of the bands with enough shared q-grams."""
    hashes = gram_hashes(letters)
    at = np.flatnonzero(passages.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
    low, high = np.searchsorted(passages.grams, hashes[at]), np.searchsorted(passages.grams, hashes[at], "right")
    at, low, count = at[high > low], low[high > low], (high - low)[high > low]
    entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    at = np.repeat(at, count)
    text = np.searchsorted(first, at, "right") - 1
    owner = passages.owners[entry]
    diagonal = at - passages.offsets[entry] + WINDOW  # never negative
    step = passages.budgets[owner] + 1
    # Band k covers diagonals from k * step to (k + 2) * step.
    band = np.concatenate([diagonal // step, diagonal // step - 1])
    key = (np.tile(text, 2) * len(passages.items) + np.tile(owner, 2)) * (len(letters) + 2 * WINDOW) + band + 1
    keys, shared = np.unique(key, return_counts=True)
    pair, band = keys // (len(letters) + 2 * WINDOW), keys % (len(letters) + 2 * WINDOW) - 1
    text, owner = pair // len(passages.items), pair % len(passages.items)
    enough = shared >= passages.bounds[owner]
    return text[enough], owner[enough], band[enough] * (passages.budgets[owner[enough]] + 1) - WINDOW


def align(passages: Passages, owner: np.ndarray, letters: np.ndarray, low: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(edits, last position) of the best alignment of each passage inside its band.

    The passage's character i meets positions low + i to low + i + width of the
    text; all bands are aligned together, one character of the passages a step.
    """
    width = 2 * (int(passages.budgets.max()) + 1) if len(passages.lengths) else 0
    columns = np.arange(width + 1)
    cost = np.zeros((len(owner), width + 1), np.int32)
    edits, last = np.full(len(owner), 1 << 20), np.zeros(len(owner), np.int64)
    for i in range(int(passages.lengths[owner].max()) if len(owner) else 0):
        at = low[:, None] + i + columns
        inside = (at >= start[:, None]) & (at < end[:, None])
        here = np.where(inside, letters[np.clip(at, 0, len(letters) - 1)], 0)
        replaced = cost + (here != passages.letters[owner, i][:, None])
        replaced[:, :-1] = np.minimum(replaced[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(replaced - columns, axis=1) + columns
        done = passages.lengths[owner] == i + 1
        best = cost[done].argmin(axis=1)
        edits[done], last[done] = cost[done, best], low[done] + i + best
    return edits, last


def find_passages(passages: Passages, run: TextRun) -> list[tuple[int, int, int, int, int]]:
    """(text, item, start byte, end byte, edits) for every item found in a text of the run.

    Passages of one item in one text are reported once, from the first to the
    last, with the edits of the best.
    """
    letters, at, first = compact(run)
    if not len(passages.items) or len(letters) < Q:
        return []
    text, owner, low = _bands(passages, letters, first)
    edits, last = align(passages, owner, letters, low, first[text], first[text + 1])
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    good = (edits <= passages.budgets[owner]) & (last < first[text + 1])
    for t, o, e, z in zip(text[good].tolist(), owner[good].tolist(), edits[good].tolist(), last[good].tolist()):
        key = (t, int(passages.items[o]))
        a = int(at[max(z - int(passages.lengths[o]) + 1, int(first[t]))] - run.starts[t])
        b = int(at[z] - run.starts[t]) + 1
        start, end, least = found.get(key, (a, b, e))
        found[key] = (min(start, a), max(end, b), min(least, e))
    return [(t, item, *span) for (t, item), span in sorted(found.items())]


def _benchmark_parts(benchmark: DataFrame, item_col: str, text_col: str, part_bytes: int) -> Iterator[Passages]:
    items = benchmark.select(F.col(item_col).cast("bigint").alias("item"), F.col(text_col).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = int(size // part_bytes) + 1
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).filter("text IS NOT NULL AND item IS NOT NULL").orderBy("item", "text").collect()
        yield index_passages([r.item for r in rows], [r.text for r in rows])


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", part_bytes: int = PART_BYTES
) -> DataFrame:
    """(id, item, start, end, edits): benchmark items that stand in documents, offsets in characters."""
    id_type = docs.schema[id_col].dataType.simpleString()
    result = None
    for passages in _benchmark_parts(benchmark, item_col, "text", part_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(passages)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for run in text_runs(batch.column(1)):
                    for t, item, a, b, edits in find_passages(shared.value, run):
                        data = run.data[run.starts[t] : run.ends[t]].tobytes()
                        start = len(data[:a].decode("utf-8", "ignore"))
                        rows.append((run.first + t, item, start, start + len(data[a:b].decode("utf-8", "ignore")), edits))
                columns = list(zip(*rows)) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns[0], pa.int64())), *[pa.array(c, pa.int64()) for c in columns[1:]]],
                    names=[id_col, "item_id", "start", "end", "edits"],
                )

        found = docs.select(id_col, text_col).mapInArrow(search, f"`{id_col}` {id_type}, item_id bigint, start bigint, end bigint, edits bigint")
        result = found if result is None else result.unionByName(found)
    return result


def drop_leaking(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", part_bytes: int = PART_BYTES) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for passages in _benchmark_parts(benchmark, item_col, "text", part_bytes):
        shared, at = docs.sparkSession.sparkContext.broadcast(passages), docs.columns.index(text_col)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared, at=at) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(batch.num_rows, bool)
                for run in text_runs(batch.column(at)):
                    kept[[run.first + f[0] for f in find_passages(shared.value, run)]] = False
                yield batch.filter(pa.array(kept))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
