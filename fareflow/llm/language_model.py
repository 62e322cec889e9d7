"""A modified Kneser-Ney language model over characters and words, counted by Spark.

Text is reduced to 64 symbols: small letters, one for all capitals, one for all digits, blank, line
end, punctuation, and a few for bytes beyond ASCII. An n-gram of four symbols is a 24-bit key, so
the table of counts has at most 16.7 million rows however large the corpus is, and keys of shorter
n-grams and contexts follow from it by shifts. Above them stand whole words, hashed to 63 bits: their
table grows with the corpus. Every text of the corpus is counted, whole.

The model is kept as sorted arrays of keys with a log-probability for each, and back-off weights for
each context. A lookup is a binary search; an n-gram that was never seen backs off to a shorter one,
and a word to its spelling. A text doesn't vouch for its own words: its own uses are taken from the
counts first, so a word that no other text has is judged by its spelling alone.

Every task gets the words that make up at least one in ``FREQUENT`` of all words used, so they are at most
so many. The rarer ones stay in a table, and a join finds them; none of them is frequent enough to be
a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.operators.lineage import written

ORDER = 4
BITS = 6
START = 0
BLOCK = 1 << 20
FREQUENT = 1 << 20


def _symbol(byte: int) -> int:
    char = chr(byte)
    if "a" <= char <= "z":
        return 1 + byte - ord("a")
    if "A" <= char <= "Z":
        return 27
    if char.isdigit() and byte < 128:
        return 28
    if char in " .,\n":
        return 29 + " .,\n".index(char)
    return 33 + byte % 13 if byte < 128 else 46 + byte % 18


# Symbol 0 stands before each text and is never in one.
SYMBOLS = bytes(map(_symbol, range(256)))
# Letters, digits and bytes beyond ASCII make up words.
IN_WORD = np.array([0 < s < 29 or s >= 46 for s in range(1 << BITS)])
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BIT = np.uint64(1 << 63)
# Odd factors, each of which puts the passages of a text in an order of its own.
PASSAGES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def keys_of(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (text number, key) for every symbol of the texts and the three before it."""
    parts, of, held = [], [], 0
    pad = bytes(ORDER - 1)
    for number, text in enumerate(texts):
        data = pad + (text or "").encode().translate(SYMBOLS)
        for at in range(0, len(data) - len(pad), BLOCK):
            part = data[at : at + BLOCK + len(pad)]
            parts.append(part)
            of.append(number)
            held += len(part)
            if held >= BLOCK:
                yield _keys(parts, of)
                parts, of, held = [], [], 0
    if parts:
        yield _keys(parts, of)


def _keys(parts: list[bytes], of: list[int]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
    key = codes[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        key |= codes[ORDER - 1 - back : len(codes) - back] << np.uint32(BITS * back)
    length = np.array([len(p) for p in parts])
    text = np.repeat(np.array(of), length)[ORDER - 1 :]
    # The last symbols of one part and the first of the next make no n-gram.
    whole = np.arange(len(codes)) - np.repeat(np.cumsum(length) - length, length) >= ORDER - 1
    whole = whole[ORDER - 1 :]
    return text[whole], key[whole]


class Words(NamedTuple):
    """The words of a block: where their symbols are, where each begins among those, and its key."""

    symbols: np.ndarray
    begins: np.ndarray
    keys: np.ndarray


def words_of(text: np.ndarray, keys: np.ndarray) -> Words:
    """The words in a block of ``keys_of``. Their keys are negative, those of n-grams aren't."""
    last = keys & np.uint32((1 << BITS) - 1)
    inside = IN_WORD[last]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1] | (text[1:] != text[:-1])
    symbols = np.flatnonzero(inside)
    begins = np.flatnonzero(begin[symbols])
    if not len(begins):
        return Words(symbols, begins, np.zeros(0, np.int64))
    place = np.arange(len(symbols)) - np.repeat(begins, np.diff(begins, append=len(symbols)))
    powers = np.cumprod(np.full(int(place.max()) + 1, HASH_BASE))
    hashed = np.add.reduceat(last[symbols].astype(np.uint64) * powers[place], begins)
    return Words(symbols, begins, (hashed | WORD_BIT).view(np.int64))


def count_ngrams(texts: DataFrame) -> DataFrame:
    """(key, n) for every n-gram and word of the single text column; tasks add up before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << ORDER * BITS, np.uint32)
        for batch in batches:
            for text, keys in keys_of(batch.iloc[:, 0].tolist()):
                found, n = np.unique(keys, return_counts=True)
                total[found] += n.astype(np.uint32)
                found, n = np.unique(words_of(text, keys).keys, return_counts=True)
                yield pd.DataFrame({"key": found, "n": n})
        found = np.flatnonzero(total)
        for at in range(0, len(found), BLOCK):
            part = found[at : at + BLOCK]
            yield pd.DataFrame({"key": part, "n": total[part].astype(np.int64)})

    return texts.mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """What is taken from counts of 1, 2 and more, given how many keys have counts of 1 to 4."""
    n1, n2, n3, n4 = (n + 0.5 for n in (n1, n2, n3, n4))
    base = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * base * n2 / n1, 2 - 3 * base * n3 / n2, 3 - 4 * base * n4 / n3], 0.1, [0.9, 1.8, 2.7])


class Level(NamedTuple):
    """N-grams of one length: sorted keys with log-probabilities, sorted contexts with log back-off weights."""

    keys: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class LanguageModel(NamedTuple):
    """Levels from single symbols up."""

    levels: list[Level]

    def log_chance(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """The natural logarithm of each last symbol's probability after the symbols before it."""
        if order == 0:
            return np.full(len(keys), -np.log(1 << BITS), np.float32)
        level = self.levels[order - 1]
        at, seen = _find(level.keys, keys)
        out = level.chances[at]
        rest = keys[~seen]
        if len(rest):
            context, known = _find(level.contexts, rest >> np.uint32(BITS))
            shorter = rest & np.uint32((1 << BITS * (order - 1)) - 1)
            out[~seen] = np.where(known, level.weights[context], 0) + self.log_chance(shorter, order - 1)
        return out


def kneser_ney(keys: np.ndarray, counts: np.ndarray) -> LanguageModel | None:
    """The model from the counts of all n-grams of the full length; None without any.

    Shorter n-grams count the different symbols seen before them. Each level takes one of three
    discounts from a count, for counts of 1, 2 and more, and gives what it took to the level below.
    """
    if not len(keys):
        return None
    order = np.argsort(keys)
    tables = [(keys[order].astype(np.uint32), counts[order].astype(np.float64))]
    for n in range(ORDER - 1, 0, -1):
        found, before = np.unique(tables[0][0] & np.uint32((1 << BITS * n) - 1), return_counts=True)
        tables.insert(0, (found, before.astype(np.float64)))
    levels: list[Level] = []
    for n, (found, number) in enumerate(tables, 1):
        take = discounts(*(float((number == k).sum()) for k in (1, 2, 3, 4)))
        taken = take[np.minimum(number, 3).astype(int) - 1]
        contexts, of = np.unique(found >> np.uint32(BITS), return_inverse=True)
        total = np.bincount(of, number)
        weight = np.bincount(of, taken) / total
        below = LanguageModel(levels).log_chance(found & np.uint32((1 << BITS * (n - 1)) - 1), n - 1)
        chance = (number - taken) / total[of] + weight[of] * np.exp(below)
        levels.append(Level(found, np.log(chance).astype(np.float32), contexts, np.log(weight).astype(np.float32)))
    return LanguageModel(levels)


class Vocabulary(NamedTuple):
    """The frequent words' sorted keys and counts, and what all words share.

    ``taken`` is the discount of each count up to 3, ``rest`` the logarithm of what the discounts leave to
    spelling.
    """

    keys: np.ndarray
    counts: np.ndarray
    total: float
    taken: np.ndarray
    rest: float

    def log_chance(self, others: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Of words that other texts use so often, and whose spelling has these log-probabilities."""
        own = (others - self.taken[np.minimum(others, 3).astype(int)]) / self.total
        with np.errstate(divide="ignore"):
            return np.logaddexp(np.log(own), self.rest + spelled)

    def log_chance_column(self, others: Column, spelled: Column) -> Column:
        """The same in Spark."""
        taken = F.element_at(F.lit(self.taken.tolist()), F.least(others, F.lit(3)).cast("int") + 1)
        own, spelling = F.log((others - taken) / self.total), spelled + self.rest
        both = F.greatest(own, spelling) + F.log1p(F.exp(-F.abs(own - spelling)))
        return F.when(others > 0, both).otherwise(spelling)


class Fitted(NamedTuple):
    """The parts that every task gets, and the table (key, n) of the rarer words."""

    model: LanguageModel
    vocabulary: Vocabulary
    rare: DataFrame


def fit_language_model(texts: DataFrame, frequent: int = FREQUENT) -> Fitted | None:
    """Count every text of the single column and build the model; None without any text.

    Collected are at most one row for each n-gram, ``frequent`` words, and one row of sums.
    """
    counts = written(count_ngrams(texts), "ngram-counts")
    ngrams = counts.where("key >= 0").toPandas()
    model = kneser_ney(ngrams["key"].to_numpy(np.uint32), ngrams["n"].to_numpy())
    if model is None:
        return None
    words = counts.where("key < 0")
    having = [F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]
    total, number, *n = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), *having).first()
    taken = discounts(*n)
    left = taken @ [n[0], n[1], number - n[0] - n[1]] / total if total else 1.0
    often = F.col("n") * frequent >= total
    known = words.where(often).toPandas().sort_values("key")
    # The last key is no word's, so that there is always one to compare with.
    keys, held = np.append(known["key"].to_numpy(np.int64), 0), np.append(known["n"].to_numpy(np.int64), 0)
    vocabulary = Vocabulary(keys, held, float(max(total, 1)), np.append(0.0, taken), float(np.log(left)))
    return Fitted(model, vocabulary, words.where(~often))


def least_passages(of: np.ndarray, keys: np.ndarray, texts: int) -> np.ndarray:
    """For each text the least hashes of its runs of three words, one for each of ``PASSAGES``.

    Texts that share most runs share most of these. ``of`` is the text of each word, in order.
    """
    least = np.full((texts, len(PASSAGES)), np.iinfo(np.int64).max)
    word = keys.view(np.uint64)
    run = (word[:-2] * HASH_BASE + word[1:-1]) * HASH_BASE + word[2:]
    whole = of[2:] == of[:-2]
    run, of = run[whole], of[2:][whole]
    if len(run):
        begins = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        run ^= run >> np.uint64(32)
        for n, factor in enumerate(PASSAGES):
            mixed = run * factor
            mixed = (mixed ^ mixed >> np.uint64(29)) * HASH_BASE >> np.uint64(1)
            least[of[begins], n] = np.minimum.reduceat(mixed, begins).astype(np.int64)
    return least


class Surprise(NamedTuple):
    """For each text: how many symbols and words it has, the negative log-probability of its symbols and of
    its frequent words, its rare words with how often it uses them and the mean log-probability of
    their spelling, and its least passages."""

    symbols: np.ndarray
    words: np.ndarray
    of_symbols: np.ndarray
    of_words: np.ndarray
    rare: list[np.ndarray]
    times: list[np.ndarray]
    spelled: list[np.ndarray]
    passages: list[np.ndarray]


def surprise(model: LanguageModel, vocabulary: Vocabulary, texts: list[str | None]) -> Surprise:
    """Measure the texts. Blocks of a very long text are measured as if they were texts of their own."""
    number, used, of_symbols, of_words = np.zeros((4, len(texts)))
    rare = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    passages = np.full((len(texts), len(PASSAGES)), np.iinfo(np.int64).max)
    for text, keys in keys_of(texts):
        chance = model.log_chance(keys).astype(np.float64)
        number += np.bincount(text, minlength=len(texts))
        of_symbols -= np.bincount(text, chance, len(texts))
        words = words_of(text, keys)
        if len(words.keys):
            spelled = np.add.reduceat(chance[words.symbols], words.begins)
            of = text[words.symbols[words.begins]]
            used += np.bincount(of, minlength=len(texts))
            passages = np.minimum(passages, least_passages(of, words.keys, len(texts)))
            # One group for each word of each text.
            group = words.keys.view(np.uint64) * (2 * of.astype(np.uint64) + np.uint64(1)) + of.astype(np.uint64)
            _, first, member, times = np.unique(group, return_index=True, return_inverse=True, return_counts=True)
            of, word, spelled = of[first], words.keys[first], np.bincount(member, spelled) / times
            # Rounded here, so that frequent words cost the same as if they were written with the rare ones.
            spelled = spelled.astype(np.float32).astype(np.float64)
            at, frequent = _find(vocabulary.keys, word)
            found = vocabulary.log_chance(np.maximum(vocabulary.counts[at] - times, 0)[frequent], spelled[frequent])
            of_words -= np.bincount(of[frequent], found * times[frequent], len(texts))
            for column, values in zip(rare, (of, word, times, spelled), strict=True):
                column.append(values[~frequent])
    of, words, times, spelled = map(np.concatenate, rare)
    # Small types: these columns are most of what is written for a text.
    columns = words, times.astype(np.int32), spelled.astype(np.float32)
    order = np.argsort(of, kind="stable")
    ends = np.cumsum(np.bincount(of, minlength=len(texts)))[:-1]
    return Surprise(number, used, of_symbols, of_words, *(np.split(column[order], ends) for column in columns), list(passages))
