"""Access to the cluster's file systems from Python tasks."""

import sys

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and a path within it."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
