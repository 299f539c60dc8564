"""Distributed listing and reading of large numbers of small files.

Spark's built-in scan lists a few large folders serially and holds the full listing in one process.
It also silently skips empty files and files with a hidden path component.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_millis, unix_millis

from tillhouse import schemas
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.sources.task_fs import resolve

# Use one read task per core, within these size bounds. Each file adds a fixed open cost in bytes.
MIN_TASK_BYTES = 2 * 2**20
MAX_TASK_BYTES = 64 * 2**20
OPEN_COST_BYTES = 16 * 2**10

# Folders down to this depth (the day level) are distributed across tasks.
_DEALT_DEPTH = 3
# Number of file names or bytes a task buffers before emitting a record batch.
_CHUNK_NAMES = 4_096
_CHUNK_BYTES = 2**20


def list_files(spark: SparkSession, folders: Sequence[str], suffix: str) -> DataFrame:
    """List each file's ``path``, ``modificationTime``, ``length`` and root folder (``top``)."""

    def list_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for root in (root for batch in batches for root in batch["top"].to_pylist()):
            fs, base = resolve(root)
            paths = [base]
            for depth in range(_DEALT_DEPTH + 1):
                recursive = depth == _DEALT_DEPTH
                if paths:
                    rows = [
                        {"top": root, "folder": folder, "whole": recursive}
                        for folder in paths
                    ]
                    yield pa.RecordBatch.from_pylist(rows)
                entries = (
                    info
                    for path in paths
                    for info in fs.get_file_info(FileSelector(path))
                )
                paths = (
                    []
                    if recursive
                    else [info.path for info in entries if not info.is_file]
                )

    def list_folder_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            fs, base = resolve(row["top"])
            entries = fs.get_file_info(
                FileSelector(row["folder"], recursive=row["whole"])
            )
            matches = (
                info for info in entries if info.is_file and info.path.endswith(suffix)
            )
            for infos in batched(matches, _CHUNK_NAMES):
                columns = {
                    "top": [row["top"]] * len(infos),
                    "path": [row["top"] + info.path[len(base) :] for info in infos],
                    "length": [info.size for info in infos],
                    "millis": [info.mtime_ns // 10**6 for info in infos],
                }
                yield pa.RecordBatch.from_pydict(columns)

    roots_df = create_local_dataframe(
        spark, schemas.schema(top=schemas.STRING), zip(folders)
    )
    dirs_df = roots_df.mapInArrow(
        list_subfolders, "top string, folder string, whole boolean"
    )
    dirs_df = dirs_df.repartition(spark.sparkContext.defaultParallelism, "folder")
    df = dirs_df.mapInArrow(
        list_folder_files, "top string, path string, length long, millis long"
    )
    return df.withColumn("modificationTime", timestamp_millis("millis")).drop("millis")


def read_files(listing_df: DataFrame) -> DataFrame:
    """Return ``path``, ``modificationTime`` and ``content`` for the given ``list_files`` rows."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_resolve = cache(resolve)
        buffer = []
        n_bytes = 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            root = row.pop("top")
            fs, base = cached_resolve(root)
            with fs.open_input_file(base + row["path"][len(root) :]) as file:
                buffer.append(row | {"content": file.read()})
            n_bytes += len(buffer[-1]["content"]) + len(row["path"])
            if n_bytes >= _CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    listing_df = materialize(listing_df, "listed")
    cost = listing_df.agg(F.sum(col("length") + OPEN_COST_BYTES)).first()[0] or 1
    n_cores = listing_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(n_cores, math.ceil(cost / MIN_TASK_BYTES)), math.ceil(cost / MAX_TASK_BYTES)
    )
    paths_df = listing_df.select(
        "top", "path", unix_millis("modificationTime").alias("millis")
    )
    paths_df = paths_df.repartition(n_tasks, "path")
    df = paths_df.mapInArrow(read_partition, "path string, millis long, content binary")
    return df.select(
        "path", timestamp_millis("millis").alias("modificationTime"), "content"
    )
