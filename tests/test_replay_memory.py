"""Tests for memory usage when replaying archived files. File contents are synthetic."""

from pyspark.sql.functions import expr

from tillhouse.sources.replay import restore_batch_files
from tillhouse.sources.scratch import materialize


def test_replay_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    archived_df = spark.range(200, numPartitions=1).select(
        expr("'day=' || id % 3 || '/' || id || '.json'").alias("object_key"),
        expr("timestamp_ntz '2026-06-17 12:00'").alias("last_modified"),
        expr("rpad(string(id), 100000)").alias("body"),
    )
    map_in_arrow = type(archived_df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 2 * 2**20:
            raise MemoryError(f"a task was handed {batch.nbytes} bytes at once")
        return batch

    def map_with_size_check(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(archived_df), "mapInArrow", map_with_size_check)
    restore_batch_files(materialize(archived_df, "archived"), str(tmp_path))
    restored_files = {
        int(path.stem): path.read_text() for path in tmp_path.glob("day=*/*")
    }
    assert restored_files == {i: str(i).ljust(100_000) for i in range(200)}
