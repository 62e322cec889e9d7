"""Readers and writers: JDBC round trip over an embedded database, load-id tables."""

import tempfile
import uuid

from fareflow.operators.features import training_pairs
from fareflow.sources.files import append_table, read_table
from tests import rows as R

# Embedded in-memory Derby: visible only inside this JVM, no server and no port.
DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_append_table_reads_back_one_load(spark):
    path = tempfile.mkdtemp(prefix="table-") + "/t"
    df = R.preferences(spark, [(1,) + ("x",) * 9])
    first = append_table(df, path)
    second = append_table(df.union(df), path)
    assert read_table(spark, path, df.schema, first).count() == 1
    assert read_table(spark, path, df.schema, second).count() == 2
    assert read_table(spark, path, df.schema).count() == 3
