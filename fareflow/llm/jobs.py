"""Runnable jobs over a folder of tables: each applies one operator to a whole table.

The jobs return ids, measures and digests of the results, so that two runs are easy to compare;
the operators themselves return the texts, spans and places.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.config import run_folder
from fareflow.llm import (
    decontamination,
    importance,
    line_dedup,
    near_duplicates,
    packing,
    page_text,
    personal_data,
    quality_classifier,
    quality_rules,
    sharding,
    toxicity,
    url_rules,
)
from fareflow.operators.lineage import checkpoint
from fareflow.plans.inputs import path_of

# Host, path and verdict of each rule for page addresses.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
ACCEPTED = 0.7
SHARDS = 40
BALANCED_SHARDS_LAW = "bytes"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(path_of(data_dir, name))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allow or block verdict of every page address, and the rule behind it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from three quarters of the labels."""
    docs, held_out = table(spark, data_dir, "documents"), _fold(4) == 2
    model = quality_classifier.fit_quality(docs, table(spark, data_dir, "labels").where(~held_out))
    return _scored(docs, held_out, quality_classifier.quality_score(F.col("text"), model))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from two thirds of the labels."""
    docs, held_out = table(spark, data_dir, "documents"), _fold(3) == 1
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    return _scored(docs, held_out, toxicity.toxicity_score(F.col("text"), model))


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because others have them too, and a digest of what stays."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its place there, for shards of near equal bytes.

    The first map deals the slots in turn; the second version, stored beside it, moves slots until
    the shards hold near equal bytes.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    slotted = checkpoint(sharding.with_slots(docs).drop("text"))
    maps = run_folder(spark, "shard-maps")
    first = sharding.first_map(SHARDS)
    sharding.save_map(spark, first, 0, maps)
    sharding.save_map(spark, sharding.rebalance(first, sharding.slot_bytes(slotted), SHARDS), 1, maps)
    slot_map = sharding.load_map(spark, maps)
    placed = sharding.place_in_shard(sharding.assign_shards(slotted, slot_map), slot_map, ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit(BALANCED_SHARDS_LAW).alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )


def _written(spans: str) -> Column:
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(parts, ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: counts of the patterns' spans, their digest, and all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_tagger(docs))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(_written("base_spans"), 256).alias("base_sha256"),
        _written("spans").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id among its near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def tokenizer_ranks() -> bytes:
    """The rank file of the byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_ranks())


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts, the perplexity and the verdict of the quality rules for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return quality_rules.apply_quality_rules(docs)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of every document that lie in benchmark passages, and the items they come from."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def target_like_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents drawn for their likeness to the benchmark texts, ranked, and the score of all others."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    ranked = importance.rank_draws(docs, table(spark, data_dir, "benchmark"), percent=10)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_main_text(pages).select("page_id", "url", "text", "n_chars")
