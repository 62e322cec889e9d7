"""Finding benchmark passages in training documents by winnowing.

An item's passages are its windows of 13 consecutive words; an item of fewer words is one window.
A word of a document is hit if it lies in a passage that the document holds word for word.

Texts become arrays of word hashes. Of every 8 consecutive runs of 6 words, the run with the
smallest hash is a fingerprint. Eight such runs span 13 words, so two texts that share 13 words
choose the same fingerprint there, wherever the words stand. Fingerprints of documents and items
meet in an equi-join, and each meeting is extended: the windows of 13 words around it are compared
word by word. All of it runs in Spark's own expressions.

The fingerprints of the items are broadcast when their number is within a checked bound; then
nothing but hits is shuffled. Beyond it, the fingerprints of the documents are shuffled to meet
them, with the words around each.

Defined results: a null, empty or wordless text has no words and no hits; null or wordless items
are skipped; items with the same id count as one; rows that share a document id are judged each by
its own text; with no items no document is contaminated; all columns stay, except that columns
called n_words, n_hit, items and contaminated are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.text import ascii_lower, let
from fareflow.operators.joins import broadcast_rows, checked_broadcast

# Once A to Z are lower-cased, words are runs of 0-9, a-z and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 13
RUN = 6
# Runs that fit in a window: the minimum of so many is taken, by halving.
RUNS = WINDOW - RUN + 1
# A fingerprint is 34 bits of hash, then the position, so that of equal hashes the first is least.
POSITION_BITS = 30
CONTEXT_ROW_BYTES = 300


def word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _least_of_next(values: Column, ahead: int) -> Column:
    """Each value or the one ``ahead`` places on, whichever is less; alone at the end."""
    return F.transform(values, lambda v, i: F.least(v, F.get(values, i + ahead)))


def fingerprints(words: Column) -> Column:
    """The distinct minima over every 8 consecutive runs, each as hash bits and position (from 1)."""
    place = F.sequence(F.lit(1), F.size(words) - RUN + 1)
    mark = lambda i: F.shiftleft(F.shiftright(F.xxhash64(F.slice(words, i, RUN)), POSITION_BITS), POSITION_BITS).bitwiseOR(i.cast("long"))
    runs = F.when(F.size(words) >= RUN, F.transform(place, mark)).otherwise(F.array().cast("array<long>"))
    of_2 = lambda v: let(_least_of_next(v, 1), of_4)
    of_4 = lambda v: let(_least_of_next(v, 2), of_8)
    of_8 = lambda v: F.array_distinct(_least_of_next(v, 4))
    return let(runs, of_2)


def _marked(texts: DataFrame, keep: list[str], text_col: str) -> DataFrame:
    """A row for each fingerprint: its hash, its position, and all words of its text."""
    both = let(word_hashes(F.col(text_col)), lambda w: F.struct(w.alias("words"), fingerprints(w).alias("marks")))
    marks = texts.select(*keep, both.alias("_t")).select(*keep, "_t.words", F.explode("_t.marks").alias("_mark"))
    return marks.select(
        *keep,
        "words",
        F.shiftright("_mark", POSITION_BITS).alias("hash"),
        F.col("_mark").bitwiseAND((1 << POSITION_BITS) - 1).cast("int").alias("at"),
    )


def _around(words: Column, at: Column) -> Column:
    """The words that a window with the run at ``at`` can hold."""
    return F.slice(words, F.greatest(at - (RUNS - 1), F.lit(1)), F.least(at, F.lit(RUNS)) + WINDOW - 1)


def _shared_windows(near: Column, lead: Column, item: Column, item_lead: Column) -> Column:
    """How many words before the run each shared window starts. Leads count the words before the run."""
    same = lambda back: (
        (F.size(F.slice(item, item_lead - back + 1, WINDOW)) == WINDOW)
        & (F.slice(item, item_lead - back + 1, WINDOW) == F.slice(near, lead - back + 1, WINDOW))
    )
    return F.filter(F.sequence(F.lit(0), F.least(lead, item_lead)), same)


def _long_hits(docs: DataFrame, items: DataFrame, key: list[str], text_col: str, max_rows: int) -> DataFrame:
    before = lambda at: F.least(at - 1, F.lit(RUNS - 1))
    known = _marked(items, ["item_id"], "item_text")
    known = known.select("item_id", "hash", _around(F.col("words"), F.col("at")).alias("item_words"), before(F.col("at")).alias("item_lead")).distinct()
    marks = _marked(docs, key, text_col)
    small = checked_broadcast(known, max_rows)
    if small is known:
        marks = marks.withColumn("words", _around(F.col("words"), F.col("at"))).withColumn("shift", F.col("at") - before(F.col("at")) - 1)
    else:
        marks = marks.withColumn("shift", F.lit(0))
    met = marks.join(small, "hash")
    lead = F.col("at") - F.col("shift") - 1
    back = F.explode(_shared_windows(F.col("words"), lead, F.col("item_words"), F.col("item_lead")))
    return met.select(*key, "item_id", "at", back.alias("back")).select(
        *key, "item_id", (F.col("at") - F.col("back")).alias("first"), F.lit(WINDOW).alias("n")
    )


def _short_hits(docs: DataFrame, items: DataFrame, key: list[str], text_col: str, lengths: list[int], max_rows: int) -> DataFrame:
    """Hits of items that are shorter than a window: all runs of those lengths are compared."""
    known = items.select("item_id", word_hashes(F.col("item_text")).alias("words")).distinct()
    sizes = F.array(*[F.lit(n) for n in lengths])
    runs_of = lambda w, n: F.transform(
        F.sequence(F.lit(1), F.size(w) - n + 1), lambda i: F.struct(i.alias("first"), n.alias("n"), F.slice(w, i, n).alias("words"))
    )
    runs = lambda w: F.flatten(F.transform(F.filter(sizes, lambda n: n <= F.size(w)), lambda n: runs_of(w, n)))
    runs = docs.select(*key, F.explode(let(word_hashes(F.col(text_col)), runs)).alias("_r")).select(*key, "_r.*")
    return runs.join(checked_broadcast(known, max_rows), "words").select(*key, "item_id", "first", "n")


def _covered(spans: Column) -> Column:
    """How many positions sorted spans (first, n) cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    step = lambda a, s: let(
        F.greatest(a["end"], s["first"] + s["n"]),
        lambda end: F.struct(end.alias("end"), (a["total"] + end - F.greatest(a["end"], s["first"])).cast("long").alias("total")),
    )
    return F.aggregate(spans, start, step, lambda a: a["total"])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    max_broadcast_marks: int = broadcast_rows(CONTEXT_ROW_BYTES),
) -> DataFrame:
    """Add n_words, n_hit, items (ids of the items found) and contaminated to every document.

    A document is contaminated if at least a twentieth of its words are hit.
    """
    docs = docs.drop("n_words", "n_hit", "items", "contaminated")
    items = benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("item_text"))
    n_words = lambda text: F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))
    sized = items.withColumn("_n", n_words(F.col("item_text")))
    # Bounded: lengths below that of a window.
    lengths = sorted(r["_n"] for r in sized.where(F.col("_n").between(1, WINDOW - 1)).select("_n").distinct().collect())
    texts = docs.select(F.col(id_col).alias("_found_id"), F.xxhash64(text_col).alias("_found_text"), F.col(text_col).alias("_words_of"))
    key = ["_found_id", "_found_text"]
    hits = _long_hits(texts, sized.where(F.col("_n") >= WINDOW), key, "_words_of", max_broadcast_marks)
    if lengths:
        short = sized.where(F.col("_n").between(1, WINDOW - 1))
        hits = hits.union(_short_hits(texts, short, key, "_words_of", lengths, max_broadcast_marks))
    found = hits.groupBy(*key).agg(
        _covered(F.array_sort(F.collect_set(F.struct("first", "n")))).alias("_found_hit"), F.collect_set("item_id").alias("_found_items")
    )
    judged = docs.withColumns({"n_words": n_words(F.col(text_col)).cast("long"), "_found_own": F.xxhash64(text_col)})
    judged = judged.join(found, F.col(id_col).eqNullSafe(F.col("_found_id")) & (F.col("_found_own") == F.col("_found_text")), "left")
    judged = judged.withColumns({
        "n_hit": F.coalesce("_found_hit", F.lit(0)).cast("long"),
        "items": F.coalesce("_found_items", F.array().cast(found.schema["_found_items"].dataType)),
    })
    judged = judged.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    return judged.drop("_found_own", *found.columns)
