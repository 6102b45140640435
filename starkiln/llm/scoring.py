"""Scoring of texts by a log-bilinear language model.

Words are lower-cased (A-Z) runs without white space; every text ends with an
end token. All passes over the texts run in tasks:

1. count every token of the training texts;
2. count which vocabulary word follows which, as sparse (context, word) pairs;
3. train the vectors on these pairs;
4. score every text.

The vocabulary grows with the corpus: all words seen MIN_COUNT times or more, up
to the COMMON most frequent ones, which bounds the vectors every task holds. All
other tokens share one class; inside it a token has its add-one share.

Each word has a vector as context and one as target. The log-odds of a pair
against its words' frequencies are the product of the two vectors, trained by
noise-contrastive estimation: observed pairs are told apart from pairs with
words drawn from the frequencies. Context and target vectors take turns: while
one side is fixed, each vector of the other depends on its own pairs only, so
every task fits the words of its buckets. Matrix products over the whole
vocabulary then give each context's normaliser, so probabilities add up to one.

Counts of all tokens can be too many for one machine. The most frequent ones
are sent to every task; other tokens meet their counts in hash buckets, and
only sums per text come back. Null texts are empty texts: one end token.
Without training texts, all probabilities are uniform.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.llm.buckets import bucket_count, by_bucket, joined, packed_rows
from starkiln.llm.texts import TextRun, mix, text_runs, words
from starkiln.session import checkpoint_dir

MIN_COUNT = 5  # occurrences from which a word has vectors of its own
COMMON = 1 << 16  # tokens whose counts and vectors every task holds
DIMENSIONS = 16
NOISE = 10  # noise pairs per observed pair
NOISE_WORDS = 256  # words drawn per step, shared by the vectors of a bucket
SWEEPS = 2  # turns of each side
PRIOR = 2.0  # pull of vectors towards zero, in observed pairs
REST, END = 0, 1  # classes: all other tokens, and the end of a text
_END_HASH = np.uint64(1)
_FLUSH = 1 << 21

_COUNTS = pa.schema([("bucket", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())])
_ROWS = pa.schema([("doc", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("model", pa.float64())])
_SUMS = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("sums", pa.binary())])
_PARTS = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("first", pa.binary()), ("second", pa.binary())])


def tokens(run: TextRun) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first) of a run: the words of each text, then its end token."""
    found = words(run)
    owners = np.concatenate([found.owners(), np.arange(len(run))])
    order = np.argsort(owners, kind="stable")
    hashes = np.concatenate([found.hashes, np.full(len(run), _END_HASH)])[order]
    return hashes, found.first + np.arange(len(run) + 1)


def _counted(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal hashes merged, ascending, with their counts added."""
    if not len(hashes):
        return hashes, counts
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    return hashes[first], np.add.reduceat(counts, first)


def _count_values(texts: DataFrame, values_of: Callable[[TextRun], np.ndarray], bucket_key: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Counts of the 64-bit values that `values_of` finds in a one-column text table, packed by bucket."""
    buckets = bucket_count(texts.sparkSession)

    def rows(hashes: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        h, c = _counted(np.concatenate(hashes), np.concatenate(counts))
        return packed_rows([(b, h[at], c[at]) for b, at in by_bucket(bucket_key(h), buckets)], _COUNTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, held = [], [], 0
        for batch in batches:
            for run in text_runs(batch.column(0)):
                found, times = np.unique(values_of(run), return_counts=True)
                hashes.append(found)
                counts.append(times)
                held += len(found)
                if held > _FLUSH:
                    yield rows(hashes, counts)
                    hashes, counts, held = [], [], 0
        if hashes:
            yield rows(hashes, counts)

    return _added_up(texts.mapInArrow(count, "bucket int, hashes binary, counts binary"))


def _added_up(partial: DataFrame) -> DataFrame:
    """One row per bucket: its values ascending, their counts, and how many there are of both."""

    def add(table: pa.Table) -> pa.Table:
        hashes, counts = _counted(joined(table["hashes"], np.uint64), joined(table["counts"], np.int64))
        return pa.table(
            {"bucket": table["bucket"].slice(0, 1), "hashes": [hashes.tobytes()], "counts": [counts.tobytes()], "tokens": [int(counts.sum())], "types": [len(hashes)]},
            schema=pa.schema([*_COUNTS, ("tokens", pa.int64()), ("types", pa.int64())]),
        )

    return partial.groupBy("bucket").applyInArrow(add, "bucket int, hashes binary, counts binary, tokens bigint, types bigint")


def count_tokens(texts: DataFrame) -> DataFrame:
    """Counts of all tokens of a one-column text table, packed: bucket, hashes, counts, tokens, types."""
    return _count_values(texts, lambda run: tokens(run)[0], lambda hashes: hashes)


def most_frequent(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The `limit` most frequent tokens (ties by hash) and their counts, most frequent first."""

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for h, c in zip(batch.column(0), batch.column(1)):
                hashes, times = np.frombuffer(h.as_py(), np.int64), np.frombuffer(c.as_py(), np.int64)
                best = np.lexsort((hashes, -times))[:limit]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[best]), pa.array(times[best])], names=["hash", "count"])

    best = counts.select("hashes", "counts").mapInArrow(top, "hash bigint, count bigint").orderBy(F.desc("count"), "hash").limit(limit).toArrow()
    return best["hash"].to_numpy().view(np.uint64), best["count"].to_numpy()


class Lookup:
    """Numbers of known hashes; -1 for others."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes)
        self.sorted = hashes[self.order]

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.sorted):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        return np.where(self.sorted[at] == hashes, self.order[at], -1)


def classes_of(numbers: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Model classes of tokens given by their number among the common ones."""
    return np.where(numbers >= 0, classes[numbers] if len(classes) else REST, REST)


def count_pairs(texts: DataFrame, common: np.ndarray, classes: np.ndarray) -> DataFrame:
    """How often each class follows each class, packed by the bucket of the context.

    A pair is the number context * 2^32 + word. A text starts after an end token.
    """
    shared = texts.sparkSession.sparkContext.broadcast((common, classes))

    def pairs(run: TextRun) -> np.ndarray:
        found = classes_of(Lookup(shared.value[0])(tokens(run)[0]), shared.value[1]).astype(np.uint64)
        return np.concatenate(([np.uint64(END)], found[:-1])) << np.uint64(32) | found

    return _count_values(texts, pairs, lambda codes: mix(codes >> np.uint64(32)))


def turned(pairs: DataFrame) -> DataFrame:
    """The same pairs as word * 2^32 + context, packed by the bucket of the word."""
    buckets = bucket_count(pairs.sparkSession)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for h, c in zip(batch.column(0), batch.column(1)):
                codes, counts = np.frombuffer(h.as_py(), np.uint64), np.frombuffer(c.as_py(), np.int64)
                codes = codes << np.uint64(32) | codes >> np.uint64(32)
                yield packed_rows([(b, codes[at], counts[at]) for b, at in by_bucket(mix(codes >> np.uint64(32)), buckets)], _COUNTS)

    return _added_up(pairs.select("hashes", "counts").mapInArrow(turn, "bucket int, hashes binary, counts binary"))


def fit_vectors(codes: np.ndarray, counts: np.ndarray, others: np.ndarray, shares: np.ndarray, own_bias: int, seed: int, steps: int = 10, rate: float = 0.25) -> tuple[np.ndarray, np.ndarray]:
    """(words, their vectors) fitted to ascending pairs word * 2^32 + other, with the `others`' vectors fixed.

    Noise words are drawn by `shares`, the frequencies of the others. Of the last
    two columns of a vector, `own_bias` is its bias; the other one stays 1.
    """
    rng = np.random.default_rng(seed)
    words, first = np.unique(codes >> np.uint64(32), return_index=True)
    other = (codes & np.uint64(0xFFFFFFFF)).astype(np.int64)
    seen, sizes = others[other], np.diff(np.append(first, len(codes)))
    total = np.add.reduceat(counts, first).astype(np.float32)[:, None]
    weights = counts.astype(np.float32)
    vectors = np.zeros((len(words), others.shape[1]), np.float32)
    constant = -1 if own_bias == -2 else -2
    vectors[:, constant] = 1
    mean, square = np.zeros_like(vectors), np.zeros_like(vectors)
    limits = np.cumsum(shares)
    for step in range(1, steps + 1):
        odds = np.einsum("ij,ij->i", np.repeat(vectors, sizes, axis=0), seen)
        missed = weights / (1 + np.exp(np.clip(odds, -30, 30)) / NOISE)  # weight times the chance that the pair was noise
        noise = others[np.minimum(np.searchsorted(limits, rng.random(NOISE_WORDS) * limits[-1]), len(others) - 1)]
        taken = 1 / (1 + NOISE * np.exp(-np.clip(vectors @ noise.T, -30, 30)))
        slope = np.add.reduceat(missed[:, None] * seen, first) / total - taken @ noise * np.float32(NOISE / NOISE_WORDS)
        slope -= vectors * (np.float32(PRIOR) / total)
        slope[:, constant] = 0
        mean, square = 0.8 * mean + 0.2 * slope, 0.9 * square + 0.1 * slope**2
        scale = rate * (1 - (step - 1) / steps) / (np.sqrt(square / (1 - 0.9**step)) + 1e-4)
        vectors += (scale * mean / (1 - 0.8**step)).astype(np.float32)
    return words.astype(np.int64), vectors


def starting_vectors(size: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Random target vectors, with 1 and a bias of 0 as last columns."""
    vectors = np.random.default_rng(11).normal(0, 0.5, (size, dimensions + 2)).astype(np.float32)
    vectors[:, -2:] = 1, 0
    return vectors


def normalisers(contexts: np.ndarray, targets: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The log of what the scores of all words add up to after each context."""
    total = np.zeros(len(contexts))
    for i in range(0, len(targets), 4096):
        total += np.exp(np.minimum(contexts @ targets[i : i + 4096].T, 60)) @ shares[i : i + 4096].astype(np.float32)
    return np.log(total)


def train_vectors(pairs: DataFrame, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context vectors, target vectors and normalisers of all classes, fitted in tasks."""
    spark = pairs.sparkSession
    by_word = turned(pairs).checkpoint(eager=True)
    targets = starting_vectors(len(shares))
    contexts = np.zeros_like(targets)
    contexts[:, -1] = 1

    def fitted(side: DataFrame, others: np.ndarray, own_bias: int, result: np.ndarray) -> np.ndarray:
        shared = spark.sparkContext.broadcast((others, shares))

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bucket, h, c in zip(*(column.to_pylist() for column in batch.columns)):
                    if h:
                        found = fit_vectors(np.frombuffer(h, np.uint64), np.frombuffer(c, np.int64), *shared.value, own_bias, bucket)
                        yield packed_rows([(bucket, *found)], _COUNTS)

        result = result.copy()
        for row in side.select("bucket", "hashes", "counts").mapInArrow(fit, "bucket int, hashes binary, counts binary").toLocalIterator():
            result[np.frombuffer(row.hashes, np.int64)] = np.frombuffer(row.counts, np.float32).reshape(-1, result.shape[1])
        return result

    for _ in range(SWEEPS):
        contexts = fitted(pairs, targets, -2, contexts)
        targets = fitted(by_word, contexts, -1, targets * (np.arange(targets.shape[1]) == targets.shape[1] - 2))
    contexts = fitted(pairs, targets, -2, contexts)
    shared = spark.sparkContext.broadcast((contexts, targets, shares))
    rows = 512

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0).to_pylist():
                sums = normalisers(shared.value[0][block * rows : (block + 1) * rows], *shared.value[1:])
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sums.tobytes()])], names=["block", "sums"])

    blocks = spark.range(-(-len(shares) // rows)).mapInArrow(add_up, "block bigint, sums binary").collect()
    return contexts, targets, np.concatenate([np.frombuffer(r.sums) for r in sorted(blocks, key=lambda r: r.block)])


@dataclass
class LanguageModel:
    """What tasks need to score: common tokens with counts and classes, and the classes' shares and vectors."""

    common: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    targets: np.ndarray
    normalisers: np.ndarray

    def log10(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """log10 probabilities of classes after classes."""
        odds = np.einsum("ij,ij->i", self.contexts[context], self.targets[word])
        return (np.log(self.shares)[word] + np.minimum(odds, 60) - self.normalisers[context]) / np.log(10)


def score_corpus(docs: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all texts with a model of the texts where `is_training` holds.

    Every row is scored, also rows with a null or repeated id. Returns id_col,
    n_tokens, n_known, train_tokens, base_score (add-one token frequencies) and
    score (the model), both as log10 probabilities of the whole text.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    buckets = bucket_count(spark)
    training = docs.filter(is_training).select(text_col)
    counts = count_tokens(training).checkpoint(eager=True)
    n, v = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    common, times = most_frequent(counts, COMMON)
    classes = np.zeros(len(common), np.int64)
    own = np.flatnonzero((common != _END_HASH) & (times >= MIN_COUNT))
    classes[own] = np.arange(len(own)) + 2
    classes[common == _END_HASH] = END
    named = int(times[classes > 0].sum())
    class_counts = np.bincount(classes, times, len(own) + 2)
    class_counts[REST] = n - named
    shares = (class_counts + 1) / (class_counts + 1).sum()
    vectors = train_vectors(count_pairs(training, common, classes).checkpoint(eager=True), shares)
    rest_size = np.log10(n - named + v - int((classes > 0).sum()) + 1)
    shared = spark.sparkContext.broadcast(LanguageModel(common, times, classes, shares, *vectors))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        lookup, logs = Lookup(model.common), np.log10(model.counts + 1.0)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for run in text_runs(batch.column(1)):
                hashes, first = tokens(run)
                numbers = lookup(hashes)
                found = classes_of(numbers, model.classes)
                common_log = np.where(numbers >= 0, logs[numbers] if len(logs) else 0.0, 0.0)
                pair_log = model.log10(np.concatenate(([END], found[:-1])), found)
                in_class = np.where(found == REST, common_log - rest_size, 0.0)
                size = np.diff(first)
                totals = np.stack([np.ones(len(run)), size, np.add.reduceat((numbers >= 0).astype(float), first[:-1]), np.add.reduceat(common_log, first[:-1]), np.add.reduceat(pair_log + in_class, first[:-1])])
                run_ids = ids[run.first : run.first + len(run)]
                # Finished sums travel with the rare tokens and pass through their bucket.
                rows = [(int(run_ids[0] % buckets), 1, run_ids, totals.T.copy())]
                rare = np.flatnonzero(numbers < 0)
                owner = np.repeat(run_ids, size)[rare]
                rows += [(b, 2, hashes[rare[at]], owner[at]) for b, at in by_bucket(hashes[rare], buckets)]
                yield packed_rows(rows, _PARTS)

    def look_up(table: pa.Table) -> pa.Table:
        kinds = table["kind"].to_numpy()
        part = lambda kind, column, dtype: joined(table[column].filter(pa.array(kinds == kind)), dtype)
        totals = part(1, "second", np.float64).reshape(-1, 5)
        known, known_counts = part(0, "first", np.uint64), part(0, "second", np.int64)
        hashes, owners = part(2, "first", np.uint64), part(2, "second", np.int64)
        numbers = Lookup(known)(hashes)
        logs = np.where(numbers >= 0, np.log10(known_counts[numbers] + 1.0) if len(known) else 0.0, 0.0)
        docs_here, at = np.unique(owners, return_inverse=True)
        log_sums, known_sums = np.bincount(at, logs, len(docs_here)), np.bincount(at, numbers >= 0, len(docs_here))
        ids = np.concatenate([part(1, "first", np.int64), docs_here])
        sums = np.concatenate([totals, np.stack([np.zeros(len(docs_here)), np.zeros(len(docs_here)), known_sums, log_sums, log_sums], axis=1)])
        rows = [(b, ids[x], sums[x]) for b, x in by_bucket(mix(ids.view(np.uint64)), buckets)]
        return pa.Table.from_batches([packed_rows(rows, _SUMS)])

    def add_up(table: pa.Table) -> pa.Table:
        """One row per text from the sums of all buckets; repeated rows have added up and are divided again."""
        ids, at = np.unique(joined(table["ids"], np.int64), return_inverse=True)
        copies, *sums = (np.bincount(at, v, len(ids)) for v in joined(table["sums"], np.float64).reshape(-1, 5).T)
        n_tokens, n_known, base, model_log = (x / np.maximum(copies, 1) for x in sums)
        columns = [ids, n_tokens.round().astype(np.int64), n_known.round().astype(np.int64), base, model_log]
        return pa.table([pa.array(c) for c in columns], schema=_ROWS)

    # Rows equal in id and text have the same scores, so a hash of both can stand for them.
    row_key = F.xxhash64(F.col(id_col), F.col(text_col))
    parts = docs.select(row_key, text_col).mapInArrow(score, "bucket int, kind int, first binary, second binary")
    parts = parts.unionByName(counts.select("bucket", F.lit(0).alias("kind"), F.col("hashes").alias("first"), F.col("counts").alias("second")))
    sums = parts.groupBy("bucket").applyInArrow(look_up, "bucket int, ids binary, sums binary")
    total = sums.groupBy("bucket").applyInArrow(add_up, "doc bigint, n_tokens bigint, n_known bigint, base double, model double")
    return docs.select(id_col, row_key.alias("doc")).join(total, "doc").select(
        id_col, "n_tokens", "n_known", F.lit(n).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(float(np.log10(n + v + 1)))).alias("base_score"),
        F.col("model").alias("score"),
    )
