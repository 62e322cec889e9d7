"""Quality rules: repeated words, and bands of perplexity for each language.

A document fails the base rule if it has few words, or if over half of its words lie in runs of three
words that it repeats. The others are judged by a language model counted over all documents, once by
their symbols and once by their words. For either, each language has a band around the middle of its
documents' log-perplexities, and documents beyond its lower end (monotonous text) or its upper end
(noise) are rejected.

A band reaches the same multiple of the quartile distance beyond either quartile, so it follows the
bulk of a language and not its outliers. Copies and near copies count once, or a large group of them would
set the band. As the model has counted each copy, they look more regular than other texts: the lower end
moves down to where it is with every copy counted, so that they aren't taken for monotonous. Short texts have uneven perplexities, so the distance from the
middle is first reduced for them.

Defined results: a null text has no words and fails the base rule; a null language is a language of its
own; a language with one or two documents that pass the base rule keeps them; repeated rows are judged each; all columns stay, except that columns with the new names are replaced.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.language_model import FREQUENT, Fitted, fit_language_model, surprise
from fareflow.operators.joins import checked_broadcast
from fareflow.operators.lineage import checkpoint, written

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\x0b\x0c\r"
LEAST_WORDS = 50
MOST_REPEATED = 0.5
# How many quartile distances a band reaches beyond the quartiles.
REACH = 2.0
# With so many documents in a language its bands reach twice as far as with very many.
UNSURE_AT = 5
# Texts of so many characters have about twice the spread of long ones.
EVEN_AT = 200
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SURPRISE = "symbols double, words double, of_symbols double, of_words double, rare array<long>, times array<int>, spelled array<float>, passages array<long>"
PERPLEXITIES = ["log_perplexity", "word_log_perplexity"]
# Quartile distances count as so much at least; languages of varied texts have about twice as much.
LEAST_DISTANCE = {"log_perplexity": 0.015, "word_log_perplexity": 0.2}
NEW = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *PERPLEXITIES, "base_failed", "kept"]


class Counts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    count = Counter(windows)
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if count[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def base_counts(text: str | None) -> Counts:
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(WHITE)]
    blank = len(data) - len(data.translate(None, WHITE))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return Counts(len(words), len(text) - blank, symbols, len(lines) - len(set(lines)), repeated_words(words))


def measured(docs: DataFrame, fitted: Fitted | None, text_col: str) -> DataFrame:
    """The documents without their texts, with the base counts and the log-perplexities of each text.

    A task measures whole texts but for their rare words; a join brings the counts of those.
    """
    others = [c for c in docs.columns if c != text_col]
    if fitted is None:
        zeros = [F.lit(0).cast("long").alias(c) for c in Counts._fields]
        return docs.select(*others, *zeros, *[F.lit(None).cast("double").alias(c) for c in PERPLEXITIES], F.lit(None).cast("array<long>").alias("_passages"))
    model, vocabulary, rare_words = fitted

    @F.pandas_udf(f"{COUNTS}, {SURPRISE}")
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([base_counts(t) for t in texts], columns=Counts._fields)
        return rows.assign(**surprise(model, vocabulary, texts.tolist())._asdict())

    rows = written(docs.select(*others, measure(F.col(text_col)).alias("_m"), F.monotonically_increasing_id().alias("_row")), "measured-texts")
    asked = rows.select(F.col("_row").alias("_of"), F.explode(F.arrays_zip("_m.rare", "_m.times", "_m.spelled")).alias("_w"))
    met = asked.join(rare_words, F.col("_w.rare") == F.col("key"))
    chance = vocabulary.log_chance_column(F.greatest(F.col("n") - F.col("_w.times"), F.lit(0)), F.col("_w.spelled"))
    costs = met.groupBy("_of").agg(F.sum(-chance * F.col("_w.times")).alias("_cost"))
    totals = [F.col("_m.of_symbols"), F.col("_m.of_words") + F.coalesce("_cost", F.lit(0.0))]
    means = [total / F.nullif(F.col(n), F.lit(0.0)) for total, n in zip(totals, ["_m.symbols", "_m.words"], strict=True)]
    rows = rows.join(costs, F.col("_row") == F.col("_of"), "left")
    perplexities = [m.alias(c) for m, c in zip(means, PERPLEXITIES, strict=True)]
    return rows.select(*others, *[f"_m.{c}" for c in Counts._fields], *perplexities, F.col("_m.passages").alias("_passages"))


def with_base_rule(rows: DataFrame) -> DataFrame:
    few = F.col("n_words") < LEAST_WORDS
    return rows.withColumn("base_failed", few | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def one_of_each(rows: DataFrame, lang_col: str) -> DataFrame:
    """One row for each group of copies or near copies in a language.

    Near copies share most runs of words, so nearly all of them agree in one least passage or the other.
    """
    for key, other in ((0, 1), (1, 0)):
        first = F.min(F.struct(F.col("_passages")[other], "_passages", *PERPLEXITIES)).alias("_first")
        rows = rows.groupBy(lang_col, F.col("_passages")[key]).agg(first).select(lang_col, "_first._passages", *[f"_first.{c}" for c in PERPLEXITIES])
    return rows


def bands(rows: DataFrame, lang_col: str, reach: float = REACH) -> DataFrame:
    """For each language the band (middle, lower, upper) of either perplexity, from the documents that pass the base rule.

    Copies and near copies count once, but the lower end is that of all documents if this is lower. Few
    documents tell less about their language, so their band is wider; no count of documents is a limit.
    """

    def band(measure: str) -> Column:
        quartiles = F.percentile_approx(measure, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(10_000))
        low, middle, high = (quartiles[i] for i in range(3))
        wide = reach * (1 + UNSURE_AT / F.count(F.lit(1))) * F.greatest(high - low, F.lit(LEAST_DISTANCE[measure]))
        return F.struct(middle.alias("middle"), (low - wide).alias("lower"), (high + wide).alias("upper")).alias(measure)

    passed = rows.where(~F.col("base_failed")).select(lang_col, "_passages", *PERPLEXITIES)

    def ranges(of: DataFrame, once: bool) -> DataFrame:
        found = of.groupBy(F.col(lang_col).alias("_lang")).agg(*map(band, PERPLEXITIES))
        return found.withColumn("_once", F.lit(once))

    def joint(measure: str) -> Column:
        middle, upper = (F.max_by(f"{measure}.{end}", "_once").alias(end) for end in ("middle", "upper"))
        return F.struct(middle, F.min(f"{measure}.lower").alias("lower"), upper).alias(f"_{measure}")

    both = ranges(passed, False).union(ranges(one_of_each(passed, lang_col), True))
    return both.groupBy("_lang").agg(*map(joint, PERPLEXITIES))


def judge(rows: DataFrame, ranges: DataFrame, lang_col: str) -> DataFrame:
    """Add ``kept`` to measured rows."""
    chars = F.col("n_words") + F.col("word_chars")
    steady = F.sqrt(chars / (chars + 3 * EVEN_AT))

    def inside(measure: str) -> Column:
        band = F.col(f"_{measure}")
        steadied = band["middle"] + (F.col(measure) - band["middle"]) * steady
        return F.coalesce(steadied.between(band["lower"], band["upper"]), F.lit(True))

    judged = rows.join(checked_broadcast(ranges), F.col(lang_col).eqNullSafe(F.col("_lang")), "left")
    judged = judged.withColumn("kept", ~F.col("base_failed") & inside(PERPLEXITIES[0]) & inside(PERPLEXITIES[1]))
    return judged.select(*[c for c in rows.columns if c != "_passages"], "kept")


def apply_quality_rules(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", frequent: int = FREQUENT) -> DataFrame:
    """Every document's other columns with its counts, log-perplexities and verdict, without the text.

    The texts are read twice: to count the model, and to measure. The measures are checkpointed, so
    the bands and the verdicts share them. ``frequent`` bounds the words that every task gets; it
    doesn't change the result.
    """
    docs = docs.drop(*NEW)
    fitted = fit_language_model(docs.select(text_col), frequent)
    rows = checkpoint(with_base_rule(measured(docs, fitted, text_col)))
    return judge(rows, bands(rows, lang_col), lang_col)


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that the rules keep, with their own columns. Rows with one id are told apart by text."""
    rows = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_text"), text_col, lang_col)
    good = apply_quality_rules(rows, text_col, lang_col).where("kept").select("_id", "_text")
    same = docs[id_col].eqNullSafe(good["_id"]) & (F.xxhash64(docs[text_col]) == good["_text"])
    return docs.join(good, same, "left_semi")
