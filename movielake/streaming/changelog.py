"""An idempotent sink for streaming aggregates emitted in update mode.

Each micro-batch writes the rows it updated into its own ``batch_id``
partition, replacing that partition only.  A micro-batch replayed after a
failure rewrites the same partition, so nothing is counted twice, and the
current value of every key is its row from the highest batch id.  Readers see
only committed batches: a partition appears when its write commits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from movielake.operators.latest import best_per_key


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch as its own partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "update", name: str | None = None) -> None:
    """Process everything that has landed, then stop; a later call resumes from ``checkpoint``."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_rows(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Each key's row from its latest micro-batch."""
    log_schema = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(log_schema).parquet(path)
    payload = [f.name for f in schema.fields if f.name not in keys]
    return best_per_key(log, keys, [F.col("batch_id")], payload).select(*[f.name for f in schema.fields])
