"""Tests for distributed listing and reading of landing files. File contents are synthetic."""

from pyspark.sql.functions import col

from tests.building import batch_body, write_landing_file, rows, sale
from tillhouse.sources import listing
from tillhouse.sources.landing import flatten_records, read_batches


def test_read_batches_lists_files_on_executors(spark, tmp_path):
    expected = [
        (write_landing_file(tmp_path, f"{i:03}", batch_body(sale(i))), f"T{i}")
        for i in range(300)
    ]
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    initial_count = metrics.METRIC_FILES_DISCOVERED().getCount()
    batches_df = read_batches(spark, str(tmp_path))
    assert metrics.METRIC_FILES_DISCOVERED().getCount() - initial_count < 30
    assert rows(flatten_records(batches_df), "object_key", "transaction_id") == expected


def test_read_files_partitions_by_size_without_splitting_files(
    spark, tmp_path, monkeypatch
):
    bodies = ["", *(str(i) * 400_000 for i in range(1, 20))]
    for i, body in enumerate(bodies):
        write_landing_file(tmp_path, f"{i:02}", body)
    monkeypatch.setattr(listing, "MIN_TASK_BYTES", 2**30)
    monkeypatch.setattr(listing, "MAX_TASK_BYTES", 4 * 2**20)
    files_df = listing.read_files(listing.list_files(spark, [str(tmp_path)], ".json"))
    assert files_df.rdd.getNumPartitions() == 3
    contents_df = files_df.select("path", col("content").cast("string"))
    assert [text for _, text in rows(contents_df)] == bodies
