"""A text quality classifier: naive Bayes features in a linear support vector machine.

A text is the set of its byte n-grams, hashed into a fixed number of features,
and of two word patterns: a word twice in a row, and three times in a row.
Each feature is scaled by its class log-count ratio, how much more often it
occurs in good than in bad texts; texts are scaled to length one, so that long
texts compare with short ones. A linear model is fitted to these with the
squared hinge loss by dual coordinate descent, one labelled text at a time. A
logistic curve, fitted on texts left out of a first fit, turns its margin into
a probability of the good class.

Labels are needed from a sample only: at most `max_rows` labelled texts, chosen
by the hash of their id, are turned into features in tasks and fitted on the
driver. Every text is scored, whole, in tasks. Null and empty texts have no
features and score the share of good texts. When the labelled rows hold one
class only, all texts score that share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.llm.texts import TextRun, text_runs, words

FEATURE_BITS = 18
ORDERS = (2, 4)
MAX_ROWS = 6000
EPOCHS = 12
PENALTY = 1.0


def gram_features(run: TextRun, bits: int = FEATURE_BITS, orders: tuple[int, ...] = ORDERS) -> Iterator[np.ndarray]:
    """The ascending distinct feature numbers of every text of a run."""
    data = run.data.astype(np.uint32)
    hashed = []
    for order in orders:
        code = np.zeros(max(len(data) - order + 1, 0), np.uint32)
        for k in range(order):
            code = code * np.uint32(257) + data[k : k + len(code)]
        hashed.append(((code + np.uint32(order)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits))
    seen = np.zeros((1 << bits) + 2, bool)
    repeated = _repeats(run)
    for i, (start, end) in enumerate(zip(run.starts.tolist(), run.ends.tolist())):
        parts = [h[start : max(end - order + 1, start)] for h, order in zip(hashed, orders)]
        if end - start > 2000:  # cheaper than sorting for long texts
            for part in parts:
                seen[part] = True
            found = np.flatnonzero(seen)
            seen[found] = False
        else:
            found = np.unique(np.concatenate(parts))
        yield np.append(found, (1 << bits) + np.arange(repeated[i])) if repeated[i] else found


def _repeats(run: TextRun) -> np.ndarray:
    """Per text: 2 with a word three times in a row, 1 with one twice in a row, else 0."""
    found = words(run)
    owners, longest = found.owners(), np.zeros(len(run), np.int64)
    same = (found.hashes[1:] == found.hashes[:-1]) & (owners[1:] == owners[:-1])
    longest[owners[1:][same]] = 1
    longest[owners[2:][same[1:] & same[:-1]]] = 2
    return longest


@dataclass
class QualityModel:
    """score = 1 / (1 + exp(-(slope * margin + shift))); margin = weights over the text's features."""

    weights: np.ndarray
    squares: np.ndarray  # squared log-count ratios, for a text's length
    slope: float
    shift: float

    def scores(self, run: TextRun) -> np.ndarray:
        margins = np.array([self.margin(f) for f in gram_features(run)])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))

    def margin(self, features: np.ndarray) -> float:
        if not len(features):
            return 0.0
        return float(self.weights[features].sum() / np.sqrt(self.squares[features].sum() + 1e-12))


def count_ratios(texts: list[np.ndarray], good: np.ndarray, size: int) -> np.ndarray:
    """Log ratio of each feature's smoothed share in good and in bad texts."""
    counts = np.ones((2, size))
    for features, label in zip(texts, good):
        counts[int(label), features] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_margin(texts: list[np.ndarray], good: np.ndarray, size: int, epochs: int = EPOCHS, penalty: float = PENALTY) -> tuple[np.ndarray, np.ndarray]:
    """Dual coordinate descent for the squared hinge loss; returns (weights, squared ratios)."""
    ratios = count_ratios(texts, good, size)
    squares = ratios**2
    weights = np.zeros(size)
    signs = np.where(good, 1.0, -1.0)
    # Both classes weigh the same in the loss, however rare one is.
    share = np.where(good, good.mean(), 1 - good.mean())
    ridge = share / penalty  # 1 / (2 C) of each text
    alphas = np.zeros(len(texts))
    values = [ratios[f] / np.sqrt(squares[f].sum() + 1e-12) for f in texts]
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(texts)):
            if not len(texts[i]):
                continue
            gradient = signs[i] * (weights[texts[i]] @ values[i]) - 1 + ridge[i] * alphas[i]
            updated = max(alphas[i] - gradient / (1 + ridge[i]), 0.0)
            if updated != alphas[i]:
                weights[texts[i]] += (updated - alphas[i]) * signs[i] * values[i]
                alphas[i] = updated
    return weights * ratios, squares


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margin to probability (Newton steps)."""
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    # Smoothed targets keep the curve finite when the classes separate.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (beta - [1.0, 0.0])), -5, 5)
    return float(max(beta[0], 0.0)), float(beta[1])


def fit(texts: list[np.ndarray], good: np.ndarray, bits: int = FEATURE_BITS) -> QualityModel:
    """Fit the classifier to texts given as feature numbers and their labels."""
    size = (1 << bits) + 2
    if not len(texts) or good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(size), np.zeros(size), 1.0, float(np.log(share / (1 - share))))
    fold = np.arange(len(texts)) % 4 == 0
    slope, shift = 4.0, 0.0
    if all(good[part].any() and not good[part].all() for part in (fold, ~fold)):
        model = QualityModel(*fit_margin([t for t, out in zip(texts, fold) if not out], good[~fold], size), 1.0, 0.0)
        slope, shift = fit_curve(np.array([model.margin(t) for t, out in zip(texts, fold) if out]), good[fold])
    return QualityModel(*fit_margin(texts, good, size), slope, shift)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = MAX_ROWS) -> QualityModel:
    """Fit on at most `max_rows` labelled texts; rows with a null label are left out."""
    chosen = labelled.filter(F.col(label_col).isNotNull()).select(F.xxhash64(id_col).alias("pick"), text_col, F.col(label_col).cast("int").alias("label"))
    picked = chosen.select("pick").orderBy("pick").limit(max_rows).agg(F.max("pick")).scalar()
    chosen = chosen.filter(F.col("pick") <= picked)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f.astype(np.int32).tobytes() for run in text_runs(batch.column(1)) for f in gram_features(run)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), batch.column(2)], names=["pick", "features", "label"])

    rows = sorted(chosen.mapInArrow(features, "pick bigint, features binary, label int").collect(), key=lambda r: (r.pick, r.label, r.features))
    return fit([np.frombuffer(r.features, np.int32) for r in rows], np.array([r.label == 1 for r in rows], bool))


def score_texts(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that each whole text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c != score_col]
    text_at = names.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(r) for r in text_runs(batch.column(text_at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))], names=[*names, score_col])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*[f"`{n}`" for n in names]).schema)
    return docs.select(*[f"`{n}`" for n in names]).mapInArrow(run, f"{fields}, `{score_col}` double")


def fold_of(id_col: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))
