"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. Stages but the last return the columns
of the documents table; the last returns where each piece of each document lies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.config import run_folder
from fareflow.llm import decontamination, jobs, line_dedup, near_duplicates, packing, quality_rules
from fareflow.sources.files import delete_path, matching_paths


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents share out of the texts."""
    cleaned = line_dedup.drop_shared_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs, words_per_shingle=3, max_bits=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    found = decontamination.find_contamination(docs, jobs.table(spark, sf_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs.select("doc_id", "text"), jobs.tokenizer_ranks())


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Apply the stages to the documents table; each result is written and read again.

    A run that is given the folder ``out`` of one that was stopped goes on after its last finished stage.
    Each run writes to a subfolder of its own, and deletes its result of a stage once the next one is written.
    """
    out = out or run_folder(spark, "corpus")
    own = f"{out}/{uuid.uuid4().hex[:12]}"
    finished = ((n, paths) for n in range(len(STAGES), 0, -1) if (paths := matching_paths(spark, f"{out}/*/stage-{n}/_SUCCESS")))
    done, found = next(finished, (0, []))
    docs = spark.read.parquet(found[0].removesuffix("/_SUCCESS")) if done else jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES[done:], done + 1):
        stage(spark, docs, sf_dir).write.parquet(f"{own}/stage-{number}")
        docs = spark.read.parquet(f"{own}/stage-{number}")
        if number > done + 1:
            delete_path(spark, f"{own}/stage-{number - 1}")
    return docs
