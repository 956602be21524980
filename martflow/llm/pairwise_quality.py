"""Quality scores learned from preference pairs (Bradley-Terry).

Every pair of a good and a poor labelled document prefers the good one. The logistic loss on the
difference of their features gives a linear score; the score quantile that parts the labelled documents
in their own proportion becomes 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from martflow.llm import texts

SIGNS = b"#*$%&<>"


def text_features(column: pa.Array) -> np.ndarray:
    """A row per text: shares of its characters, words and lines, all from 0 to about 1."""
    rows = []
    for part in texts.slices(column):
        data, bounds = texts.buffers(part)
        starts, ends = texts.word_bounds(data, bounds)
        first = np.searchsorted(starts, bounds)
        words = texts.spans_hash(data, starts, ends)

        def per_text(mark: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(mark)])[at]).astype(float)

        def chars(some: bytes) -> np.ndarray:
            return per_text(np.isin(np.arange(256), list(some))[data], bounds)

        size, count = np.maximum(np.diff(bounds), 1), np.maximum(np.diff(first), 1)
        again = np.concatenate([[False], words[1:] == words[:-1]])[: len(words)]
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)], float)
        upper = chars(bytes(range(65, 91))) / np.maximum(1, chars(bytes(range(65, 91)) + bytes(range(97, 123))))
        lines = chars(b"\n") + 1
        short = np.diff(first) < 10
        shares = [
            chars(SIGNS) / size, chars(b"!") / size, chars(b"|") / size, upper, chars(b"0123456789") / size,
            chars(b".,;:?") / size, per_text(again, first) / count, 1 - distinct / count, lines / count,
            per_text(ends - starts == 1, first) / count,
        ]
        shares = np.sqrt(np.clip(shares, 0, 1))
        rows.append(np.vstack([shares, np.log1p(count) / 10, np.log1p(size / count) / 5, short]).T)
    return np.concatenate(rows) if rows else np.zeros((0, 13))


@F.arrow_udf(ArrayType(DoubleType()))
def features(column: pa.Array) -> pa.Array:
    return pa.array(list(text_features(column)), pa.list_(pa.float64()))


def ranked_weights(good: np.ndarray, poor: np.ndarray, pairs: int, ridge: float = 1.0, steps: int = 15) -> np.ndarray:
    """Weights that minimise the logistic loss on feature differences of random good and poor pairs."""
    draw = np.random.default_rng(0)
    x = good[draw.integers(len(good), size=pairs)] - poor[draw.integers(len(poor), size=pairs)]
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ p - ridge * w)
    return w


def learned_ranking(labelled: DataFrame, sample: int = 20_000, pairs: int = 100_000) -> tuple[np.ndarray, float]:
    """Weights and threshold from ``labelled`` (text, quality as 0 or 1).

    At most about ``sample`` rows are used, taken by a hash of their text. If one of the labels is
    missing, all weights are 0 and the threshold alone tells which.
    """
    rows = labelled.where("quality is not null")
    share = min(1.0, sample / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1_000_000)) < share * 1_000_000)
    table = rows.select(F.col("quality").cast("int").alias("quality"), features("text").alias("x")).toArrow()
    label = table["quality"].to_numpy()
    if len(set(label)) < 2:
        return np.zeros(13), (1.0 if 0 in label else -1.0)
    x = np.array(table["x"].to_pylist())
    w = ranked_weights(x[label == 1], x[label == 0], pairs)
    return w, float(np.quantile(x @ w, (label == 0).mean()))


def quality_score(text: Column, ranking: tuple[np.ndarray, float]) -> Column:
    """Score from 0 to 1 of a text column, 0.5 at the threshold; null texts count as empty."""
    weights, threshold = ranking

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(np.clip(threshold - text_features(column) @ weights, -30, 30))))

    return score(text)
