"""Toxicity by a bag of subwords.

A word's character n-grams, its edges included, are hashed into buckets, and each bucket has a
small vector. A text is the mean of the vectors of all its n-grams; a linear softmax turns that
mean into two class probabilities. Vectors and softmax are trained together in numpy. A misspelling
that was never seen shares most n-grams, and so most of the evidence, with the words it imitates.

Training takes a bounded sample of the labelled rows, whole texts of either class. Tasks read them; only the
shares of n-grams that tell the classes apart reach the driver. Each language gets
its share of a class or an equal part, whichever is more, so that rare ones are learnt too. As the softmax is
linear, scoring needs one number per bucket, the product of its vector with the difference of the
class weights, and reads every n-gram of every text.

Defined results: a null text counts as empty; a text without n-grams has the score of the bias
alone; null labels, and labels without a document, are ignored; if a class has no row every
score is 0; a null language is a language of its own; other columns of the documents don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.operators.joins import checked_broadcast
from fareflow.operators.lineage import checkpoint

BUCKET_BITS = 18
SIZES = (4, 5, 6)
WIDTH = 8
# About so many labelled rows of each class are taken for training, and up to as many again from rare languages.
ROWS_PER_CLASS = 2000
# Buckets take part if the classes differ by so many standard errors; the rest would only be learnt by heart.
STANDARD_ERRORS = 2.5
STEPS = 200
RATE = 0.03
DECAY = 1e-3
SEED = 7
# Neutral n-grams added to each text, so that a few by chance don't decide a short one.
PRIOR = 500
# Shares of single n-grams are small; this brings them near 1.
SCALE = 500.0
BLOCK = 1 << 16
# White space becomes a blank and A to Z lower case; blanks mark the edges of words.
LETTERS = bytes(32 if b in b" \t\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def ngrams(data: bytes) -> np.ndarray:
    """The buckets of all n-grams of bytes that lie in one word, its edges included."""
    codes = np.frombuffer(data.translate(LETTERS), np.uint8)
    blank = codes == 32
    value = codes.astype(np.uint32) + np.uint32(1)
    found, hashed = [], value
    inside = np.ones(len(codes), bool)
    for n in range(2, max(SIZES) + 1):
        if len(codes) < n:
            break
        # The n-gram at i is the one before it and a further byte; the byte between may not be blank.
        inside = inside[:-1] & ~blank[n - 2 : len(codes) - 1] if n > 2 else inside[:-1]
        hashed = hashed[:-1] * np.uint32(0x01000193) ^ value[n - 1 :]
        if n in SIZES:
            found.append((hashed[inside] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def blocks(text: str | None) -> Iterator[bytes]:
    """The text between blanks, cut at blanks into blocks of bounded size where it has any."""
    data = b" " + (text or "").encode() + b" "
    at = 0
    while at < len(data) - 1:
        end = len(data) if len(data) - at <= BLOCK else data.rfind(b" ", at + 1, at + BLOCK) + 1 or at + BLOCK
        yield data[at:end]
        at = end - 1 if end < len(data) else end


class Model(NamedTuple):
    """What each bucket adds to the log-odds of class 1, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total, number = 0.0, PRIOR
        for block in blocks(text):
            found = ngrams(block)
            total += float(self.weights[found].sum(dtype=np.float64))
            number += len(found)
        return float(1 / (1 + np.exp(-np.clip(total / number + self.bias, -50, 50))))


def shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a whole text, and the share of its n-grams that each holds."""
    parts = [np.unique(ngrams(block), return_counts=True) for block in blocks(text)]
    found, at = np.unique(np.concatenate([f for f, _ in parts]), return_inverse=True)
    count = np.bincount(at, np.concatenate([n for _, n in parts]), len(found))
    return found, (count / (count.sum() + PRIOR)).astype(np.float32)


def telling(sample: DataFrame, number: list[int]) -> np.ndarray:
    """The buckets whose root mean shares differ between the classes by many standard errors.

    ``number`` has the rows of each class. Tasks add up what their texts (text, label) hold.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        roots, wholes = np.zeros((2, 2, 1 << BUCKET_BITS))
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                found, share = shares(text)
                roots[label, found] += np.sqrt(share)
                wholes[label, found] += share
        met = np.flatnonzero(wholes.any(0))
        yield pd.DataFrame({"bucket": met, "root0": roots[0, met], "root1": roots[1, met], "whole0": wholes[0, met], "whole1": wholes[1, met]})

    sums = sample.select("text", "label").mapInPandas(add_up, "bucket int, root0 double, root1 double, whole0 double, whole1 double")
    sums = sums.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in sums.columns[1:]])
    means = [F.col(f"root{k}") / number[k] for k in (0, 1)]
    spread = [(F.col(f"whole{k}") / number[k] - means[k] ** 2) / number[k] for k in (0, 1)]
    differ = F.abs(means[1] - means[0]) > STANDARD_ERRORS * F.sqrt(spread[0] + spread[1] + 1e-12)
    return np.sort(sums.where(differ).select("bucket").toPandas()["bucket"].to_numpy(np.int64))


def train(held: list[np.ndarray], held_shares: list[np.ndarray], labels: np.ndarray, kept: np.ndarray) -> Model:
    """Train vectors and softmax together by gradient descent (Adam); buckets that aren't ``kept`` stay at zero.

    Each text is given by the places in ``kept`` of the buckets that it holds, and their shares.
    """
    rng = np.random.default_rng(SEED)
    rows = len(labels)
    of = np.repeat(np.arange(rows), [len(h) for h in held])
    found, share = np.concatenate(held).astype(np.int64), np.concatenate(held_shares) * np.float32(SCALE)
    weight = (len(labels) / (2 * np.bincount(labels, minlength=2)))[labels][:, None] / len(labels)
    wanted = np.eye(2)[labels]
    values = [rng.normal(0, 0.1, (len(kept), WIDTH)), rng.normal(0, 0.5, (WIDTH, 2)), np.zeros(2)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        vectors, softmax, bias = values
        mean = np.stack([np.bincount(of, share * vectors[found, k], rows) for k in range(WIDTH)], 1)
        odds = mean @ softmax + bias
        chance = np.exp(odds - odds.max(1, keepdims=True))
        error = (chance / chance.sum(1, keepdims=True) - wanted) * weight
        pushed = error @ softmax.T
        slope = np.stack([np.bincount(found, share * pushed[of, k], len(kept)) for k in range(WIDTH)], 1)
        slopes = [slope + DECAY * vectors, mean.T @ error + DECAY * softmax, error.sum(0)]
        for i, g in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g**2
            values[i] = values[i] - RATE * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    vectors, softmax, bias = values
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[kept] = SCALE * vectors @ (softmax[:, 1] - softmax[:, 0])
    return Model(weights, float(bias[1] - bias[0]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    lang_col: str = "lang",
    rows_per_class: int = ROWS_PER_CLASS,
) -> Model | None:
    """Train on about ``rows_per_class`` documents of each class, at most twice as many, chosen by a hash of their id."""
    marks = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label"))
    marked = checkpoint(docs.select(id_col, F.col(lang_col).alias("_lang")).join(marks, id_col))
    sizes = marked.groupBy(F.col("label").alias("_label"), F.col("_lang").alias("_of")).agg(F.count(F.lit(1)).alias("_rows"))
    number, languages = F.sum("_rows").over(Window.partitionBy("_label")), F.count("_rows").over(Window.partitionBy("_label"))
    chances = sizes.select("_label", "_of", (rows_per_class / F.least(number, F.col("_rows") * languages)).alias("_chance"))
    same = (F.col("label") == F.col("_label")) & F.col("_lang").eqNullSafe(F.col("_of"))
    drawn = F.pmod(F.xxhash64(F.lit(SEED), id_col), F.lit(1 << 20)) < F.col("_chance") * (1 << 20)
    # Checkpointed, so that its size is known: it is bounded, and the texts stay where they are.
    chosen = checkpoint(marked.join(F.broadcast(chances), same).where(drawn).select(id_col, "label").distinct())
    sample = checkpoint(docs.select(id_col, F.col(text_col).alias("text")).join(checked_broadcast(chosen), id_col))
    number = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(number) < 2:
        return None
    kept = telling(sample, [number[0], number[1]])

    @F.pandas_udf("held array<int>, shares array<float>")
    def of_kept(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for found, share in map(shares, texts):
            known = np.isin(found, kept)
            rows.append((np.searchsorted(kept, found[known]), share[known]))
        return pd.DataFrame(rows, columns=["held", "shares"])

    rows = sample.select(id_col, "label", of_kept("text").alias("_t")).select(id_col, "label", "_t.*").toPandas().sort_values(id_col, kind="stable")
    return train(rows["held"].tolist(), rows["shares"].tolist(), rows["label"].to_numpy(np.int64), kept)


def toxicity_score(text: Column, model: Model | None) -> Column:
    """How likely the text is toxic, from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) if model else 0.0 for t in texts], dtype="float64")

    return score(text)
