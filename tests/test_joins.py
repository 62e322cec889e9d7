"""The size check in front of every broadcast of a lookup side."""

from fareflow.operators.joins import broadcast_rows, checked_broadcast, vector_rows


def _hinted(df) -> bool:
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def test_broadcast_only_within_the_bound(spark):
    small = spark.range(5)
    assert _hinted(checked_broadcast(small, max_rows=5))
    assert not _hinted(checked_broadcast(small, max_rows=4))


def test_bound_table_is_counted_instead_of_the_side(spark):
    side = spark.range(2)
    # The side has 2 rows, but the table it is derived from has 10: the bound decides.
    assert not _hinted(checked_broadcast(side, max_rows=5, bound=spark.range(10)))
    assert _hinted(checked_broadcast(side, max_rows=10, bound=spark.range(10)))


def test_vector_rows_fit_the_byte_budget():
    assert vector_rows(64) < broadcast_rows(100)
    assert vector_rows(64) * (8 * 64 + 64) <= 200 * 1024 * 1024
