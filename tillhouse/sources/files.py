"""File utilities for any Hadoop-compatible file system configured on the cluster."""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class HadoopPath:
    """A file or folder accessed through the Hadoop FileSystem API, as Spark's own paths are."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        raw_path = self._hadoop("Path")(str(path))
        self._fs = raw_path.getFileSystem(self._conf)
        self._path = self._fs.makeQualified(raw_path)

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def __str__(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def sizes(self) -> dict[str, int]:
        """Return file sizes in bytes by name, or an empty dict if this folder does not exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, text: str) -> None:
        """Write atomically via a temp file rename; raise ``FileExistsError`` if the file exists."""
        temp_path = self._hadoop("Path")(
            self._path.getParent(), f"_draft-{uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(str(self))


def get_input_paths(df: DataFrame) -> list[str]:
    """Return a DataFrame's input file paths, normalized so they can be passed back to a reader."""
    # DataFrame.inputFiles would make one JVM round trip per file.
    files = df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    uris = files.mkString("\n").split("\n")
    return sorted(unquote(uri).replace(":///", ":/", 1) for uri in uris if uri)


class ManagedFolder(HadoopPath):
    """A newly created, uniquely named folder. Only managed folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
