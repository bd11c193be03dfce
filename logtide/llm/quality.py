"""Text quality scores from a generalised additive model.

The model adds up one number for each feature of a text, read from a table by
the feature's bin, and one for some pairs of features. Cyclic boosting learns
the tables: each step fits a shallow tree to a single feature (or pair), so
its part stays a curve that can be printed and judged. Scoring needs no trees,
only binning and additions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.buffers import CHUNK_BYTES, text_chunks
from logtide.llm.sampling import held_out, training_ids

#: Labelled texts that a model learns from at most.
MAX_TRAINING_ROWS = 20_000
#: A text of a lower score is rejected.
THRESHOLD = 0.3

#: Kinds of bytes; later ones win. A character beyond ASCII counts once, as a letter.
_KINDS = {"other": range(128), "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": b" \t", "line": b"\n\r", "stop": b".,;:'\"-()", "shout": b"!?", "wide": range(192, 256), "rest": range(128, 192)}
_KIND = np.zeros(256, np.uint8)
for _k, _members in enumerate(_KINDS.values()):
    _KIND[list(_members)] = _k
FEATURES = ("log_chars", "upper", "digit", "space", "line", "stop", "shout", "other", "word_length", "distinct_words", "distinct_lines", "log_words")


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text: sizes, shares of kinds of characters, and how little repeats."""
    rows = []
    for data, at in text_chunks(texts):
        n = len(at) - 1
        kinds = np.zeros((n, 16))
        for first in range(0, len(data), CHUNK_BYTES):  # one row can be longer than a piece
            last = min(first + CHUNK_BYTES, len(data))
            row = np.repeat(np.arange(n), np.diff(np.clip(at, first, last)))
            kinds += np.bincount(row * 16 + _KIND[data[first:last]], minlength=16 * n).reshape(n, 16)
        share = dict(zip(_KINDS, kinds.T, strict=False))
        chars = kinds.sum(axis=1) - share["rest"]
        letters = share["lower"] + share["upper"] + share["wide"]
        words, distinct, lines = np.zeros(n), np.zeros(n), np.zeros(n)
        for i in range(n):
            text = data[at[i] : at[i + 1]].tobytes()
            parts, rows_of_text = text.split(), text.split(b"\n")
            words[i], distinct[i], lines[i] = len(parts), len(set(parts)), len(set(rows_of_text)) / len(rows_of_text)
        some = np.maximum(chars, 1)
        columns = [np.log1p(chars), share["upper"] / np.maximum(letters, 1)]
        columns += [share[k] / some for k in ("digit", "space", "line", "stop", "shout", "other")]
        columns += [letters / np.maximum(words, 1), distinct / np.maximum(words, 1), lines, np.log1p(words)]
        rows.append(np.stack(columns, axis=1))
    return np.concatenate(rows) if rows else np.empty((0, len(FEATURES)))


def _best_cut(grad: np.ndarray, hess: np.ndarray, first: int, last: int) -> tuple[float, int]:
    """The gain and place of the best split of the bins ``first`` to ``last``."""
    if last - first < 2:
        return 0.0, first
    g, h = np.cumsum(grad[first:last]), np.cumsum(hess[first:last]) + 1.0
    gain = g[:-1] ** 2 / h[:-1] + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1.0) - g[-1] ** 2 / h[-1]
    best = int(np.argmax(gain))
    return float(gain[best]), first + best + 1


@dataclass
class AdditiveModel:
    """Bin edges for each feature, and a table of scores for each feature and for the chosen pairs."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, "right") for e, x in zip(self.edges, features.T, strict=True)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = np.full(len(features), self.base)
        if self.tables and len(features):
            bins = self.bins(features)
            for k, table in enumerate(self.tables):
                total += table[bins[:, k]]
            for a, b, table in self.pairs:
                total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 60, pairs: int = 6, rate: float = 0.15
) -> AdditiveModel:
    """Learn an ``AdditiveModel`` for 0/1 ``labels``; with no rows it scores 0.5, with one label its share.

    Features take turns. A turn fits a tree of up to four leaves over the
    feature's bins to what the model still gets wrong, and adds a part of it
    to the feature's table. The pairs whose four-way split would help most
    follow in the same way.
    """
    ones = float(labels.sum())
    model = AdditiveModel(base=float(np.log((ones + 0.5) / (len(labels) - ones + 0.5))))
    if not 0 < ones < len(labels):
        return model
    model.edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in features.T]
    codes = model.bins(features)
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(labels), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            grad, hess = (np.bincount(codes[:, k], x, len(table)) for x in slopes())
            _, middle = _best_cut(grad, hess, 0, len(table))
            cuts = sorted({0, len(table), middle, _best_cut(grad, hess, 0, middle)[1], _best_cut(grad, hess, middle, len(table))[1]})
            step = np.zeros(len(table))
            for first, last in zip(cuts, cuts[1:], strict=False):
                step[first:last] = rate * grad[first:last].sum() / (hess[first:last].sum() + 1.0)
            table += step
            total += step[codes[:, k]]

    def quarters(a: int, b: int) -> tuple[float, np.ndarray]:
        """The gain of the best cut of two features into four quarters, and the quarters' values."""
        shape = len(model.tables[a]), len(model.tables[b])
        sums = [np.bincount(codes[:, a] * shape[1] + codes[:, b], x, shape[0] * shape[1]).reshape(shape) for x in slopes()]
        g, h = (x.cumsum(0).cumsum(1) for x in sums)
        part = lambda x: (x, x[:, -1:] - x, x[-1:] - x, x[-1, -1] - x[:, -1:] - x[-1:] + x)
        four = list(zip(part(g), part(h), strict=True))
        gain = sum(x**2 / (y + 1.0) for x, y in four)
        i, j = np.unravel_index(np.argmax(gain), shape)
        value = [x[i, j] / (y[i, j] + 1.0) for x, y in four]
        low, left = np.arange(shape[0])[:, None] <= i, np.arange(shape[1])[None] <= j
        return float(gain[i, j]), np.where(low, np.where(left, value[0], value[1]), np.where(left, value[2], value[3]))

    ranked = sorted(combinations(range(features.shape[1]), 2), key=lambda x: -quarters(*x)[0])
    model.pairs = [(a, b, np.zeros((len(model.tables[a]), len(model.tables[b])))) for a, b in ranked[:pairs]]
    for _ in range(rounds // 2):
        for a, b, table in model.pairs:
            step = rate * quarters(a, b)[1]
            table += step
            total += step[codes[:, a], codes[:, b]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit a model to ``labels`` (``doc_id``, ``quality`` 0 or 1) of whole texts outside the held-out fold.

    Learns from ``max_rows`` labels at most. Null or other labels are skipped.
    """
    chosen = training_ids(labels.where("quality in (0, 1)"), "quality", max_rows)
    features = F.arrow_udf(lambda x: pa.array(list(text_features(x)), pa.list_(pa.float64())), "array<double>")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(features("text").alias("x"), "label")
    found = rows.toArrow()
    x = np.array(found.column("x").to_pylist(), float).reshape(-1, len(FEATURES))
    return fit_additive_model(x, found.column("label").to_numpy().astype(float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The model's score of a text column, from 0 to 1; a null counts as an empty text."""
    return F.arrow_udf(lambda x: pa.array(model.score(text_features(x))), "double")(text)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on) for every row of ``docs``."""
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), learn_quality(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    read = lambda name: spark.read.parquet(f"{base_dir}/{name}.parquet")
    return score_quality(read("documents"), read("labels"))
