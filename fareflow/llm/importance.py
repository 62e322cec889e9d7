"""Drawing the documents that look most like a target collection.

Every text becomes runs of one or more consecutive words, hashed into a fixed number of buckets. A bucket
gains a document weight if the target uses it more than the documents do: 1000 times the logarithm of the
smoothed ratio of both shares, as a whole number. A document's weight is the mean gain of its runs, found
in one array that every task holds. Adding Gumbel noise drawn from the document's id turns "the highest
scores" into a draw without replacement in proportion to the weights, the same on every run.

The draw needs no global sort: jobs that only count rows above some thresholds narrow down the lowest score
drawn, then the highest id drawn at that score. Only the rows drawn are range-partitioned, for their ranks.

Defined results: a null, empty or wordless text has no features and weight 0; documents with fewer words
than ``min_words`` are scored but never drawn; equal scores go to the smaller id, a null id last (its noise
is that of an empty id); rows that share an id are scored each by its own text, and exactly the share asked
for is drawn also among them; an empty target or document table works; other columns stay, except that
columns called n_words, n_features, weight, score and rank are replaced.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.text import ascii_lower, let
from fareflow.operators.lineage import checkpoint
from fareflow.operators.numbering import number_rows

# Once A to Z are lower-cased, words are runs of 0-9, a-z and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
SEED = 2024
MIN_WORDS = 20
# Thresholds that one counting job tries.
CUTS = 31
MEASURES = ["n_words", "n_features", "weight", "score", "rank"]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def run_buckets(words: Column, longest: int, buckets: int) -> Column:
    """The bucket of every run of 1 to ``longest`` consecutive words."""

    def of_length(n: int) -> Column:
        # ``get`` reads one word in place, where ``slice`` would copy the whole text for every run.
        run = lambda w, i: F.concat_ws(" ", w, *[F.get(words, i + k) for k in range(1, n)])
        hashed = F.transform(words, lambda w, i: (F.crc32(run(w, i)) % buckets).cast("int"))
        return F.slice(hashed, F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(0)))

    single = F.transform(words, lambda w: (F.crc32(w) % buckets).cast("int"))
    return F.concat(single, *[of_length(n) for n in range(2, longest + 1)]) if longest > 1 else single


def bucket_counts(texts: DataFrame, text_col: str, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; one number a bucket reaches the caller."""
    runs = let(words_of(F.col(text_col)), lambda words: run_buckets(words, longest, buckets))
    found = texts.select(F.explode(runs).alias("bucket"))
    counts = np.zeros(buckets, dtype=np.int64)
    for row in found.groupBy("bucket").count().collect():
        counts[row["bucket"]] = row["count"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of the smoothed shares of each bucket, rounded down."""
    source_all, target_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratio = (target + 1.0) * source_all / ((source + 1.0) * target_all)
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _noise(id_col: str, seed: int) -> Column:
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(draw)))


def add_scores(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = 1, seed: int = SEED) -> DataFrame:
    """The documents with n_words, n_features, weight and score."""
    # Written as text, so that Spark folds it into one constant instead of thousands of expressions.
    known = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<long>")

    def measured(words: Column) -> Column:
        total = lambda found: F.aggregate(found, F.lit(0).cast("long"), lambda a, b: a + F.get(known, b))
        of_runs = lambda found: F.struct(F.size(found).cast("long").alias("n"), total(found).alias("total"))
        return F.struct(F.size(words).cast("long").alias("n_words"), let(run_buckets(words, longest, len(gains)), of_runs).alias("runs"))

    found = docs.drop(*MEASURES).withColumn("_m", let(words_of(F.col(text_col)), measured))
    n, total = F.col("_m.runs.n"), F.col("_m.runs.total")
    weight = F.when(n > 0, ((total - F.pmod(total, F.greatest(n, F.lit(1)))) / n).cast("long")).otherwise(0)
    found = found.withColumns({"n_words": F.col("_m.n_words"), "n_features": n, "weight": weight}).drop("_m")
    return found.withColumn("score", F.col("weight") + _noise(id_col, seed))


def highest_reached(rows: DataFrame, value: Column, wanted: int) -> int:
    """The highest number that at least ``wanted`` rows reach (``wanted`` is 1 or more, and no more than there are rows)."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        step = max(1, -(-(high - low) // CUTS))
        cuts = list(range(low + step, high, step)) + [high]
        counts = rows.agg(*[F.count(F.when(value >= F.lit(c), 1)) for c in cuts]).first()
        reached = [c for c, n in zip(cuts, counts, strict=True) if n >= wanted]
        low, high = max([low, *reached]), min([c for c in cuts if c not in reached], default=high + 1) - 1
    return low


def rank_draws(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    longest: int = 1,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Every document without its text, with n_words, n_features, weight, score and rank.

    The rank counts from 1, best first, and is null for documents that aren't drawn. ``percent`` of the
    documents with ``min_words`` words or more are drawn, rounded down. Ids must be whole numbers.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, target_text_col, longest, buckets))
    scored = checkpoint(add_scores(docs, gains, id_col, text_col, longest, seed).drop(text_col))
    unranked = F.lit(None).cast("long")
    able = scored.where(F.col("n_words") >= min_words)
    wanted = able.count() * percent // 100
    if not wanted:
        return scored.withColumn("rank", unranked)

    # Complements order ids from the last to the first without overflow; the null id comes after all others.
    early = F.coalesce(F.bitwise_not(F.col(id_col).cast("long")), F.lit(-(1 << 63)))
    score = highest_reached(able, F.col("score"), wanted)
    tied = able.where(F.col("score") == score)
    last = highest_reached(tied, early, wanted - able.where(F.col("score") > score).count())
    drawn = (F.col("n_words") >= min_words) & ((F.col("score") > score) | ((F.col("score") == score) & (early >= F.lit(last))))
    order = [F.col("score").desc(), F.col(id_col).asc_nulls_last(), F.col("weight").desc(), F.col("n_features")]
    # Rows that share the last id and score may be more than wanted.
    ranked = number_rows(scored.where(drawn), order, "rank", start=1)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", unranked))
