"""Replay archived batch files into a folder, for backfills and test runs."""

import os
from collections.abc import Iterator
from functools import cache
from posixpath import dirname

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx, when

from tillhouse.functions.times import epoch_micros
from tillhouse.session import default_settings
from tillhouse.sources.files import HadoopPath
from tillhouse.sources.landing_names import marked_path
from tillhouse.sources.task_fs import resolve

# Each row holds an entire file, so Spark's default batch sizes would exhaust memory.
_SMALL_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}


def restore_batch_files(archive_df: DataFrame, folder: str) -> None:
    """Write each row's ``body`` to ``folder/object_key`` with ``last_modified`` as its mtime.

    Writes run on the executors and are atomic per file and idempotent across task retries.
    If a stream would skip the name, or the file system cannot preserve the mtime, the path gets a
    marker that readers strip; see ``landing_names``.
    """
    spark = archive_df.sparkSession
    root = str(HadoopPath(spark, folder))
    is_mounted = root.startswith("file:")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve(root)
        ensure_dir = cache(fs.create_dir)
        for batch in batches:
            for key, name, micros, body in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if key.startswith("/") or ".." in key.split("/"):
                    raise ValueError(f"the key {key!r} leads out of the landing folder")
                path = f"{base}/{name}"
                temp_path = f"{dirname(path)}/.{os.urandom(16).hex()}"
                ensure_dir(dirname(path))
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(body)
                if is_mounted:
                    os.utime(temp_path, ns=(micros * 1000, micros * 1000))
                fs.move(temp_path, path)
        yield from ()

    HadoopPath(spark, root).make_folder()
    micros = epoch_micros("last_modified")
    # Spark reads mtimes at millisecond precision, and tasks can only set them on mounted storage.
    marker_micros = when(micros % 1000 != 0, micros) if is_mounted else micros
    name = marked_path(col("object_key"), marker_micros)
    df = archive_df.select("object_key", name, micros, col("body").cast("binary"))
    df = df.toDF("object_key", "name", "micros", "body")
    with default_settings(spark, _SMALL_BATCH_SETTINGS):
        df.mapInArrow(write_files, "object_key string").write.format("noop").mode(
            "append"
        ).save()


def split_into_ranges(
    df: DataFrame, sort_key: Column, n_ranges: int
) -> list[DataFrame]:
    """Split ``df`` into up to ``n_ranges`` contiguous ``sort_key`` ranges of roughly equal size.

    ``sort_key`` must be numeric and non-null. Each row belongs to exactly one range, and rows with
    equal keys share a range.
    """
    if n_ranges < 2:
        return [df]
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    bounds = sorted(
        set(df.agg(percentile_approx(sort_key, quantiles)).first()[0] or ())
    )
    if not bounds:
        return [df]
    inner_conds = [
        (sort_key > low) & (sort_key <= high) for low, high in zip(bounds, bounds[1:])
    ]
    return [
        df.filter(cond)
        for cond in (sort_key <= bounds[0], *inner_conds, sort_key > bounds[-1])
    ]
