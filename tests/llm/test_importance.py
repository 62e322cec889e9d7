"""Importance resampling against a plain version, on made-up texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.llm import importance, jobs
from tests.llm import plain

ODD = [(-5, None), (-4, ""), (-3, "?! \n"), (-2, "Éa über 12 ÉA"), (-1, "x " * 200_000), ((1 << 63) - 1, "TAIL " * 30)]


def texts(count, seed=1):
    rng = np.random.default_rng(seed)
    return [" ".join(f"w{n}" for n in rng.zipf(1.3, rng.integers(0, 80)) % 500) for _ in range(count)]


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (2, 33), (1, 100)])
def test_draw_equals_plain_version(spark, longest, percent):
    docs, target = [*enumerate(texts(400)), *ODD], [*texts(20, 2), None, ""]
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("own") for c in ("rank", "score", "bucket", "_m", "lang")})
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    out = importance.rank_draws(rows, wanted, percent=percent, longest=longest)
    assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in out.collect()} == plain.target_draws(docs, target, percent, longest=longest)
    assert {"bucket", "lang"} <= set(out.columns)


def test_repeated_and_missing_ids_are_drawn_to_the_exact_share(spark):
    rows = [(7, texts(1, 3)[0] + " word" * 20)] * 30 + [(None, "same words " * 20)] * 20
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = importance.rank_draws(docs, docs.where("false"), percent=30)
    assert out.count() == 50
    assert sorted(r["rank"] for r in out.where("rank is not null").collect()) == list(range(1, 16))


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.rank_draws(none, none).isEmpty()


def test_lowest_value_drawn(spark):
    values = sorted([-(1 << 63), (1 << 63) - 1, 0, 0, 0, 5, -7, 10**12])
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert [importance.highest_reached(rows, F.col("v"), n) for n in range(1, 9)] == values[::-1]


def test_whole_table(spark, sf001):
    docs, target = (jobs.table(spark, sf001, name).collect() for name in ("documents", "benchmark"))
    got = {r[0]: tuple(r)[1:] for r in jobs.target_like_ranks(spark, sf001).collect()}
    assert got == plain.target_draws([(r["doc_id"], r["text"]) for r in docs], [r["text"] for r in target])
