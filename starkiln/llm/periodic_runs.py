"""Stretches of a text that repeat one passage over and over.

A run is a stretch of words with a smallest period q: words q apart are equal,
the stretch holds at least `min_repeats` periods and `min_words` words, and no
neighbouring word continues it.

Take a run's start i and the place i + q. From both, the same words follow up to
the run's end, but the words before them differ, and so do those after. Such a
pair of places is called maximal. The other way round, a maximal pair at
distance d with a common stretch of at least (min_repeats - 1) * d words is a
run; nothing has to be extended. All of them are found as follows:

1. The places of a text are sorted by the words that follow (a suffix array, by
   prefix doubling), with the number of words that neighbours share. Texts and
   places whose next words don't occur again are left out: a short common stretch
   holds no run.
2. Groups of places that share a stretch form a tree. It is walked from the
   longest stretches to the shorter ones. Each group keeps its places in lists by
   the word before them. When two groups join, their common stretch ends there,
   and pairs from lists of different words are maximal.
3. Pairs are only looked up within the distance that makes them a run. A run is
   also found at multiples of its period; the smallest is kept.

Texts are handled in tasks, a megabyte of them at once; words are compared by
64-bit hashes, case included. A null or empty text has no words and no runs.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from starkiln.llm.texts import mix, text_runs, words

MIN_WORDS = 24
MIN_REPEATS = 3

Run = tuple[int, int, int]  # start, length, period


def _sorted_places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, shared): all places in the order of the values that follow them, and
    how many values each shares with the one before it."""
    n = len(values)
    places = np.argsort(values, kind="stable")
    new = np.concatenate(([True], values[places][1:] != values[places][:-1]))
    # A place's rank is the position of the first place that starts alike; -1 ends the array.
    rank = np.full(n + 1, -1)
    rank[places] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks, length, tied = [rank], 1, np.arange(n)
    while True:
        # Where several places share a rank, the rank of what follows decides.
        same = np.diff(rank[places[tied]]) == 0
        tied = tied[np.concatenate(([False], same)) | np.concatenate((same, [False]))]
        if not len(tied):
            break
        here = places[tied]
        first, following = rank[here], rank[np.minimum(here + length, n)]
        by = np.argsort(first * (n + 1) + following + 1, kind="stable")
        places[tied], first, following = here[by], first[by], following[by]
        new = np.concatenate(([True], (np.diff(first) != 0) | (np.diff(following) != 0)))
        rank = rank.copy()
        rank[places[tied]] = np.maximum.accumulate(np.where(new, tied, 0))
        ranks.append(rank)
        length *= 2
    left, right, common = places[:-1], places[1:], np.zeros(n - 1, np.int64)
    for rank in reversed(ranks):
        common += np.where(rank[left + common] == rank[right + common], length, 0)
        length //= 2
    return places, np.concatenate(([0], common))


def _repeats_window(values: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """The owners that hold some window of `width` values twice."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    with np.errstate(over="ignore"):
        windows = np.zeros(len(values) - width + 1, np.uint64)
        for k in range(width):
            windows += mix(values[k : k + len(windows)] * np.uint64(2 * k + 1))
    order = np.argsort(windows)
    twice = windows[order][1:] == windows[order][:-1]
    return np.unique(owner[order[1:][twice]])


def _shortest_common(min_words: int, min_repeats: int) -> int:
    """The least number of words that both places of a run's pair have in common."""
    return -(-min_words * (min_repeats - 1) // min_repeats)


class _Group:
    """Places that share a stretch, ascending, and the same places by the word before them."""

    __slots__ = ("places", "by_word")

    def __init__(self, place: int, word: int):
        self.places = [place]
        self.by_word = {word: [place]}

    def partners(self, place: int, word: int, nearest: int, farthest: int) -> list[int]:
        """Places from `nearest` to `farthest` words away that follow another word than `word`."""
        found = []
        for low, high in ((place - farthest, place - nearest), (place + nearest, place + farthest)):
            first, last = bisect_left(self.places, low), bisect_right(self.places, high)
            if last - first <= len(self.by_word):
                own = self.by_word.get(word, ())
                for other in self.places[first:last]:
                    at = bisect_left(own, other)
                    if at == len(own) or own[at] != other:
                        found.append(other)
                continue
            for before, places in self.by_word.items():
                if before != word:
                    found += places[bisect_left(places, low) : bisect_right(places, high)]
        return found

    def take(self, other: _Group) -> None:
        for place in other.places:
            insort(self.places, place)
        for word, places in other.by_word.items():
            mine = self.by_word.setdefault(word, [])
            for place in places:
                insort(mine, place)


def find_runs(values: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[Run]:
    """All runs of an array of 64-bit values, by start and period."""
    if not len(values):
        return []
    shortest = _shortest_common(min_words, min_repeats)
    places, shared = _sorted_places(values)
    long = shared >= shortest
    taking_part = long | np.concatenate((long[1:], [False]))
    places, shared = places[taking_part], shared[taking_part]
    before = [-1 if place == 0 else word for place, word in zip(places.tolist(), values[places - 1].tolist())]
    found: dict[tuple[int, int], int] = {}

    def join(a: _Group, b: _Group, common: int) -> _Group:
        if len(a.places) < len(b.places):
            a, b = b, a
        farthest = common // (min_repeats - 1)
        nearest = max(min_words - common, 1)
        if nearest <= farthest:
            for word, mine in b.by_word.items():
                for place in mine:
                    for other in a.partners(place, word, nearest, farthest):
                        period = abs(place - other)
                        key = min(place, other), common + period
                        found[key] = min(period, found.get(key, period))
        a.take(b)
        return a

    # Open groups, from short to long common stretches; each is joined to the one below when it ends.
    open_groups: list[tuple[int, _Group]] = []
    for place, common, word in zip(places.tolist(), shared.tolist(), before):
        _close(open_groups, common, join)
        if common < shortest:
            open_groups.clear()
        open_groups.append((common, _Group(place, word)))
    _close(open_groups, 0, join)
    return sorted((start, length, period) for (start, length), period in found.items())


def _close(groups: list[tuple[int, _Group]], common: int, join) -> None:
    """Join the open groups whose stretch is longer than `common` into the one below them."""
    while len(groups) > 1 and groups[-1][0] > common:
        length, last = groups.pop()
        below, group = groups[-1]
        groups[-1] = below, join(group, last, length)


def _texts_with_runs(column: pa.Array, min_words: int, min_repeats: int) -> Iterator[tuple[list[Run], bytes]]:
    """Per text, its runs and its words without the repetitions, joined by blanks."""
    for run in text_runs(column):
        found = words(run, fold_case=False)
        counts = np.diff(found.first)
        # A value that occurs nowhere else ends every text, and texts don't share words.
        with np.errstate(over="ignore"):
            own = mix(np.arange(1, len(run) + 1, dtype=np.uint64))
            values = np.insert(mix(found.hashes ^ own[found.owners()]), found.first[1:], mix(own + np.uint64(1)))
        owner = np.repeat(np.arange(len(run)), counts + 1)
        # Texts that hold no stretch twice have no runs; they are left out of the sorting.
        repeating = _repeats_window(values, owner, _shortest_common(min_words, min_repeats))
        chosen = np.isin(owner, repeating)
        firsts = np.concatenate(([0], np.cumsum(counts[repeating] + 1)))
        runs: list[list[Run]] = [[] for _ in range(len(run))]
        for start, length, period in find_runs(values[chosen], min_words, min_repeats):
            text = int(np.searchsorted(firsts, start, "right")) - 1
            runs[repeating[text]].append((start - int(firsts[text]), length, period))
        data = run.data.tobytes()
        for i, (start, end) in enumerate(zip(run.starts.tolist(), run.ends.tolist())):
            spelled = data[start:end].split()
            if runs[i]:
                kept = np.ones(int(counts[i]), bool)
                for first, length, period in runs[i]:
                    kept[first + period : first + length] = False
                spelled = [spelled[k] for k in np.flatnonzero(kept).tolist()]
            yield runs[i], b" ".join(spelled)


def collapse_runs(
    docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """`docs` with `runs` (start, length, period in words) and `collapsed` instead of the text.

    `collapsed` holds the words that lie in no run after its first period, with
    one blank between them. Columns of `docs` with these names are replaced.
    """
    kept = [c for c in docs.columns if c not in (text_col, "runs", "collapsed")]
    schema = StructType([docs.schema[c] for c in kept])
    run_type = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
    schema = schema.add("runs", ArrayType(run_type)).add("collapsed", StringType())
    arrow_runs = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = list(_texts_with_runs(batch.column(0), min_words, min_repeats))
            runs = [[dict(zip(("start", "length", "period"), r)) for r in found] for found, _ in results]
            collapsed = pa.array([text for _, text in results], pa.binary()).cast(pa.string())
            columns = [*batch.columns[1:], pa.array(runs, arrow_runs), collapsed]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "runs", "collapsed"])

    return docs.select(F.col(f"`{text_col}`").alias("_text"), *[F.col(f"`{c}`") for c in kept]).mapInArrow(collapse, schema)


def strongest_run(runs: Column) -> Column:
    """Of an array of runs, the one with most periods (exactly compared); ties: the first, then the shortest period."""

    def stronger(a: Column, b: Column) -> Column:
        return a["length"] * b["period"] - b["length"] * a["period"]

    def order(a: Column, b: Column) -> Column:
        more, later, longer = stronger(b, a), a["start"] - b["start"], a["period"] - b["period"]
        return F.signum(F.when(more != 0, more).when(later != 0, later).otherwise(longer)).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))
