"""Direct file I/O from Spark tasks, in a directory shared by all executors.

Each task attempt writes to a unique file name and returns that name in its result. Spark commits
only one result per task, so files from failed or duplicate attempts are never referenced.
"""

from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tillhouse.sources.files import HadoopPath
from tillhouse.sources.task_fs import resolve


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI. Raise if it already exists."""
    output_dir = HadoopPath(spark, path)
    if output_dir.exists():
        raise FileExistsError(str(output_dir))
    output_dir.make_folder()
    return str(output_dir)


def get_partition_id() -> int:
    return TaskContext.get().partitionId()


def new_attempt_name() -> str:
    return f"{get_partition_id():06d}-{uuid4().hex}"


def create_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve(uri)
    return file_system.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access. Files on a mount are memory-mapped for zero-copy reads."""
    file_system, path = resolve(uri)
    return file_system.open_input_file(path)
