"""Read JSON batch files from the landing folder, partitioned as ``year=YYYY/month=MM/day=DD/``.

Each file is read in full and parsed against an explicit schema, so a truncated file yields no
records and is reported as broken.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    desc,
    from_json,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_millis,
    url_decode,
    when,
)
from pyspark.sql.types import ArrayType

from tillhouse import schemas
from tillhouse.functions.times import naive_utc, parse_date, parse_time, time_literal
from tillhouse.session import clone_session_with_defaults
from tillhouse.sources.files import HadoopPath
from tillhouse.sources.landing_names import landing_time, object_key
from tillhouse.sources.listing import list_files, read_files
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

_LISTING_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_SOURCE_LOG_SCHEMA = "path string, timestamp long, batchId long"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Streaming re-fetches each micro-batch file's status. On a mounted file system that is one system
# call, cheaper than having a task send back a kilobyte of file status and block locations.
_MOUNTED_FS_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1),
    "spark.sql.sources.ignoreDataLocality": "true",
}


@dataclass(frozen=True)
class PullWindow:
    """A filter for files with a landing time in ``[since, until)`` and a partition in ``days``.

    Any field left as None is not applied.
    """

    since: datetime | None = None
    until: datetime | None = None
    days: tuple[date, ...] | None = None

    @classmethod
    def look_back(cls, now: datetime, minutes: int) -> "PullWindow":
        """Create a window for the last ``minutes``, pruned to the day partitions it overlaps."""
        if minutes < 0:
            raise ValueError("the look-back must not be negative")
        now = naive_utc(now)
        since = now - timedelta(minutes=minutes)
        offsets = range((now.date() - since.date()).days + 1)
        return cls(
            since,
            days=tuple(since.date() + timedelta(days=offset) for offset in offsets),
        )

    def folders(self, root: str) -> list[str]:
        if self.days is None:
            return [root]
        return [f"{root}/{day:year=%Y/month=%m/day=%d}" for day in self.days]

    def holds(self, timestamp: Column) -> Column:
        since_filter = (
            timestamp >= time_literal(self.since) if self.since else lit(True)
        )
        return (
            since_filter & (timestamp < time_literal(self.until))
            if self.until
            else since_filter
        )


def parse_batches(files: DataFrame) -> DataFrame:
    """Parse each file's ``body`` into ``file_status``, ``batch_id``, ``n_records`` and ``records``.

    The status is 'broken' if the body is not exactly one complete JSON object, 'empty' if it has
    no records, and 'ok' otherwise.
    """
    # from_json stops after the first value. To detect trailing content, wrap the body in an array
    # where a sentinel must follow it. The sentinel is random, so it won't collide with the input.
    sentinel = uuid4().hex
    wrapped = concat(
        lit(f'{{"{sentinel}":['), "body", lit(f',{{"batch_id":"{sentinel}"}}]}}')
    )
    wrapper_schema = schemas.schema(
        **{sentinel: ArrayType(schemas.ENVELOPE)}, error=schemas.STRING
    )
    parsed = files.withColumn(
        "_frame", from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)
    )
    envelopes = col("_frame")[sentinel]
    is_valid = col("_frame.error").isNull() & (
        get(envelopes, 1)["batch_id"] == sentinel
    )
    batch = when(is_valid, get(envelopes, 0))
    n_records = coalesce(array_size(batch["records"]), lit(0)).cast("long")
    status = (
        when(batch.isNull(), "broken").when(n_records == 0, "empty").otherwise("ok")
    )
    return parsed.select(
        "object_key",
        "last_modified",
        status.alias("file_status"),
        batch["batch_id"].alias("batch_id"),
        n_records.alias("n_records"),
        batch["records"].alias("records"),
    )


def flatten_records(batches: DataFrame, *fields: str) -> DataFrame:
    """Explode parsed batches into one row per record, with its source file and 1-based position.

    Pass ``fields`` to read only those fields. Selecting several afterwards does not prune the rest.
    """
    field_arrays = (col("records")[name].alias(name) for name in fields)
    records = arrays_zip(*field_arrays) if fields else col("records")
    # An inner explode would make Spark parse each file again to filter out the empty ones.
    exploded = batches.select(
        "last_modified",
        "object_key",
        posexplode_outer(records).alias("place", "record"),
    ).filter(col("place").isNotNull())
    return exploded.selectExpr(
        "last_modified", "object_key", "place + 1 AS record_pos", "record.*"
    )


def broken_files(batches: DataFrame) -> DataFrame:
    """Return the object key and landing time of each file that failed to parse."""
    return batches.filter(col("file_status") == "broken").select(
        "object_key", "last_modified"
    )


def log_broken_files(broken_df: DataFrame) -> None:
    """Log the number of broken files. Every job that writes output also persists the full list."""
    count, min_key, max_key = broken_df.selectExpr(
        "count(*)", "min(object_key)", "max(object_key)"
    ).first()
    if count:
        log.warning(
            "skipped %d broken batch files, from %s to %s", count, min_key, max_key
        )


def read_batches(
    spark: SparkSession, folder: str, window: PullWindow | None = None
) -> DataFrame:
    """Read and parse every ``*.json`` file once, into one row per file, and log the broken ones.

    Raise ``FileNotFoundError`` if the folder is missing, or if it has no batch files and no window
    is given. A window that matches no files yields an empty DataFrame.
    """
    landing_path = HadoopPath(spark, folder)
    if not landing_path.exists():
        raise FileNotFoundError(
            f"no batch file: the folder {landing_path} does not exist"
        )
    root = str(landing_path)
    pull_window = window or PullWindow()
    folders = [
        path for path in pull_window.folders(root) if HadoopPath(spark, path).exists()
    ]
    files = list_files(spark, folders, ".json")
    window_files = files.filter(
        pull_window.holds(landing_time(col("path"), col("modificationTime")))
    )
    batches = materialize(
        parse_batches(_to_file_rows(read_files(window_files), root)), "batches"
    )
    if window is None and batches.isEmpty():
        raise FileNotFoundError(f"no batch file (*.json) under {root}")
    log_broken_files(broken_files(batches))
    return batches


def get_latest_landing_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest ``last_modified`` and its file ``count`` among files a stream would emit."""
    landing_times = _scan_files(spark, [folder]).select(
        _listing_timestamp().alias("last_modified")
    )
    return (
        landing_times.groupBy("last_modified")
        .count()
        .orderBy(desc("last_modified"))
        .limit(1)
    )


def stream_batches(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream parsed batch files, oldest first, with at most ``max_files`` per micro-batch.

    A stream reads each file only once. Following Spark convention, files whose names start with
    ``_`` or ``.`` are therefore treated as in-progress uploads and skipped until renamed.
    """
    root = str(HadoopPath(spark, folder))
    session = _create_small_files_session(
        spark, _MOUNTED_FS_SETTINGS if root.startswith("file:") else None
    )
    reader = session.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    # The default maxFileAge would silently skip files more than a week older than the newest one.
    reader = reader.options(**_LISTING_OPTIONS, maxFileAge="36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return parse_batches(_to_file_rows(reader.load(root), root))


def get_micro_batch_files(
    spark: SparkSession, folder: str, checkpoint: str, micro_batch_id: int
) -> DataFrame:
    """Return a ``stream_batches`` micro-batch's files, including zero-byte files that emit no row.

    The file list comes from the checkpoint's source log, which avoids listing the folder again.
    """
    entries = spark.read.schema(_SOURCE_LOG_SCHEMA).json(
        f"{checkpoint}/sources/0/{micro_batch_id}{{,.compact}}"
    )
    path = url_decode(replace("path", lit("+"), lit("%2B")))
    path = replace(path, lit(":///"), lit(":/"))
    return entries.filter(col("batchId") == micro_batch_id).select(
        object_key(path, str(HadoopPath(spark, folder))).alias("object_key"),
        landing_time(path, timestamp_millis("timestamp")).alias("last_modified"),
    )


def folder_day() -> Column:
    """Parse the partition date from the ``object_key`` prefix, or return null if it is invalid."""
    return parse_date(
        _extract_from_object_key(r"^year=(\d{4})/month=(\d\d)/day=(\d\d)/", "$1-$2-$3")
    )


def build_file_manifest(batches: DataFrame, pulled_at: datetime) -> DataFrame:
    """Return each pulled file's timestamps, status, record count and late-arrival flag."""
    filename_timestamp = _extract_from_object_key(
        r"(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\.json\z", "$1-$2-$3T$4:$5:$6Z"
    )
    is_late = col("last_modified").cast("date") > folder_day()
    return batches.select(
        "object_key",
        folder_day().alias("folder_day"),
        parse_time(filename_timestamp).alias("named_at"),
        "last_modified",
        coalesce(is_late, lit(False)).alias("landed_late"),
        "file_status",
        "batch_id",
        "n_records",
        time_literal(pulled_at).alias("pulled_at"),
    )


def _extract_from_object_key(pattern: str, replacement: str) -> Column:
    """Extract ``pattern`` from ``object_key`` and format its groups using ``replacement``."""
    return regexp_replace(
        regexp_extract("object_key", pattern, 0), pattern, replacement
    )


def _create_small_files_session(
    spark: SparkSession, extra_settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a separate session tuned for files of a few kilobytes. By default, Spark would launch
    one listing task per file in a micro-batch and one read task for every 32 files."""
    n_cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_cores),
        "spark.sql.files.openCostInBytes": "256k",
    }
    return clone_session_with_defaults(spark, {**settings, **(extra_settings or {})})


def _scan_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    reader = (
        _create_small_files_session(spark)
        .read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return reader.options(**_LISTING_OPTIONS).load(folders)


def _listing_timestamp() -> Column:
    """Return the landing time from file metadata. Filters on it prune files before any is read."""
    return landing_time(
        col("_metadata.file_path"), col("_metadata.file_modification_time")
    )


def _to_file_rows(binary_files: DataFrame, root: str) -> DataFrame:
    return binary_files.select(
        object_key(col("path"), root).alias("object_key"),
        landing_time(col("path"), col("modificationTime")).alias("last_modified"),
        col("content").cast("string").alias("body"),
    )
