"""Document quality by regularised quadratic discriminant analysis.

A text is described by statistics of its words, lines and characters, transformed to be roughly
normal. Each class is a normal distribution with its own mean and covariance; the covariance is
shrunk towards its diagonal, then factored once (Cholesky). A text's score comes from the
difference of the two log-densities, that is, of two Mahalanobis distances and two constants.

The fit uses every labelled row: tasks sum products of the statistics, Spark adds the sums, and
one number per class and pair of statistics reaches the caller.

Defined results: a null text counts as empty, and empty texts are scored like any other; rows
with a null label, and labels without a document, are ignored; a repeated label row counts again;
with fewer than two labelled rows in a class every score is 0.5; columns of the documents don't
matter except the text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.operators.joins import checked_broadcast

SYMBOLS = b"#*$%&|<>!=~^_{}[]\\"
DIGITS = b"0123456789"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STOPS = b".,;:?"
BLOCK = 1 << 16
STATISTICS = 12
SHRINKAGE = 0.1
# Added to each variance, in units of the transformed statistics.
FLOOR = 1e-3


def _share(part: float, whole: float) -> float:
    """The log-odds of a share, with half a count on either side."""
    return float(np.log((part + 0.5) / (max(whole - part, 0) + 0.5)))


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of a whole text."""
    data = (text or "").encode()
    words = data.split()
    lines = data.split(b"\n")
    n, size = len(words), len(data)
    count = Counter(words)
    without = lambda chars: size - len(data.translate(None, chars))
    letters = sum(map(len, words))
    packed = sum(len(zlib.compress(data[at : at + BLOCK], 1)) for at in range(0, size, BLOCK))
    return [
        float(np.log1p(n)),
        float(np.log1p(letters / max(n, 1))),
        _share(without(SYMBOLS), size),
        _share(without(DIGITS), size),
        _share(without(UPPER), size),
        _share(without(STOPS), size),
        _share(n - len(count), n),
        _share(max(count.values(), default=0), n),
        _share(len(lines) - len(set(lines)), len(lines)),
        _share(sum(a == b for a, b in zip(words, words[1:], strict=False)), n),
        float(np.log((packed + 20) / (size + 20))),
        float(np.log1p(size / len(lines))),
    ]


class Discriminant(NamedTuple):
    """For each class: its mean, the inverse Cholesky factor of its covariance, and its constant."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        density = [c - 0.5 * (((rows - m) @ f.T) ** 2).sum(1) for m, f, c in zip(*self, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -50, 50)))


def discriminant(number: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """The model from each class's row count, sums and sums of products; None if a class lacks rows."""
    if number.min() < 2:
        return None
    means = sums / number[:, None]
    factors, constants = [], []
    for n, mean, product in zip(number, means, products, strict=True):
        covariance = product / n - np.outer(mean, mean)
        diagonal = np.diag(np.maximum(np.diag(covariance), 0) + FLOOR)
        lower = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + FLOOR * np.eye(len(mean)))
        factors.append(np.linalg.inv(lower))
        constants.append(np.log(n / number.sum()) - np.log(np.diag(lower)).sum())
    return Discriminant(means, np.array(factors), np.array(constants))


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per class and pair of statistics: the sum of their products over this task's rows."""
    total = np.zeros((2, STATISTICS + 1, STATISTICS + 1))
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"], strict=True):
            row = np.array([1.0, *statistics(text)])
            total[label] += np.outer(row, row)
    label, i, j = np.indices(total.shape).reshape(3, -1)
    yield pd.DataFrame({"label": label, "i": i, "j": j, "total": total.ravel()})


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Discriminant | None:
    """Fit on all documents that ``labels`` marks 0 or 1."""
    marks = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label"))
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(checked_broadcast(marks), id_col)
    sums = rows.select("text", "label").mapInPandas(_moments, "label int, i int, j int, total double")
    total = np.zeros((2, STATISTICS + 1, STATISTICS + 1))
    for r in sums.groupBy("label", "i", "j").agg(F.sum("total").alias("total")).collect():
        total[r["label"], r["i"], r["j"]] = r["total"]
    return discriminant(total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:])


def quality_score(text: Column, model: Discriminant | None) -> Column:
    """How likely the text is of class 1, from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or not len(texts):
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(model.scores(np.array([statistics(t) for t in texts])))

    return score(text)
