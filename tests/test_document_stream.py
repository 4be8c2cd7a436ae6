"""Documents that land in bundles are each loaded once."""

from movielake.streaming.documents import ingested_rows, run_document_ingest


def test_bundles_landed_before_and_after_a_restart(spark, tmp_path):
    landing, staging, quarantine, checkpoint = (str(tmp_path / x) for x in ("landing", "staging", "quarantine", "checkpoint"))
    # Documents made up for this test: "b" lands again later, "c" is broken, "d" holds two movies.
    first = [("a", '{"id": 1}'), ("b", '{"id": 2}'), ("c", '{"id"')]
    second = [("b", '{"id": 2}'), ("d", '[{"id": 3}, {"id": 4}]')]
    for files in (first, second):
        rows = spark.createDataFrame(files, "file_name string, body string").selectExpr("*", "current_timestamp() AS landed_at")
        rows.coalesce(1).write.mode("append").parquet(landing)
        run_document_ingest(spark, landing, staging, quarantine, checkpoint, bundled=True)
    assert sorted((r.file_name, r.id) for r in ingested_rows(spark, staging).collect()) == [("a", 1), ("b", 2), ("d", 3), ("d", 4)]
    assert [(r.file_name, r.reason) for r in spark.read.parquet(quarantine).collect()] == [("c", "unparsable")]
