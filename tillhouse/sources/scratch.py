"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A result that several steps read is written once and read back. Unlike a cache it survives the
loss of executors, and later steps get column pruning and a true size to plan their joins with.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import ManagedFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        folder = ManagedFolder(spark, shared_folder, "tillhouse")
        folder.remove_at_exit()
        _application_folders[key] = str(folder)
    return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, removed when the enclosing ``scratch_scope`` or application ends."""
    return f"{_scope.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables created inside the block on exit."""
    folder = ManagedFolder(spark, _get_application_folder(spark), "scope")
    token = _scope.set(str(folder))
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, prefix: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using the ``reader`` session if given."""
    spark = reader or df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
