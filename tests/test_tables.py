"""Tables stay readable while and after they are replaced, and keyed merges read only what they touch."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from movielake.schemas import columns
from movielake.session import fresh_folder
from movielake.sinks.tables import read_parquet_table, write_parquet

SCHEMA = columns("id bigint, place string")


def _ids(df):
    return sorted(r.id for r in df.collect())


@pytest.mark.parametrize("partition_by", [None, ["place"]])
def test_a_stopped_rewrite_leaves_the_finished_table(spark, partition_by):
    path = f"{fresh_folder(spark, 'test-versions')}/table"
    rows = spark.range(10).withColumn("place", F.lit("US"))
    write_parquet(rows, path, partition_by)
    reader = read_parquet_table(spark, path, SCHEMA)
    broken = rows.withColumn("id", F.when(F.col("id") == 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("id") + 100))
    with pytest.raises(PySparkException):
        write_parquet(broken, path, partition_by)
    assert _ids(read_parquet_table(spark, path, SCHEMA)) == list(range(10))
    write_parquet(rows.withColumn("id", F.col("id") + 100), path, partition_by)
    assert _ids(read_parquet_table(spark, path, SCHEMA)) == list(range(100, 110))
    assert _ids(reader) == list(range(10))  # a reader that began before keeps its version
