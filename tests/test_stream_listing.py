"""Tests for file listing in streaming micro-batches."""

from tests.building import batch_body, write_landing_file, sale
from tillhouse.sources import landing


def test_stream_on_mounted_filesystem_runs_no_file_listing_job(spark, tmp_path):
    for i in range(40):
        write_landing_file(tmp_path / "landing", f"batch-{i}", batch_body(sale(i)))
    writer = landing.stream_batches(
        spark, str(tmp_path / "landing")
    ).writeStream.format("noop")
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 40
    job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))
    assert len(job_ids) == 1
