"""WARC archives as seekable Zstandard bundles, with an index for fetching single records.

An archive is a directory of ``NAME.warc.zst`` bundles and the Parquet table ``index``. A bundle
groups its records into independent frames and ends with a seek table. The index maps each record
id to its bundle, frame and offset in that frame. It is committed last and readers only open the
bundles it lists, so task retries are safe.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import arrays
from tillhouse.llm.rows import step_settings, stored
from tillhouse.llm.seekable_zstd import FrameReader, FrameWriter
from tillhouse.llm.task_files import (
    new_attempt_name,
    create_file,
    create_output_dir,
    open_file,
)
from tillhouse.llm.warc_records import RECORD_SCHEMA, build_page_record, parse_records
from tillhouse.operators.combine import skew_safe_join
from tillhouse.sources.files import HadoopPath

FRAME_BYTES = 256 * 2**10
BUNDLE_BYTES = 2**30

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets
    the response record and the others get revisit records. ``captured_at`` defaults to now.

    A null ``html`` is written as an empty payload. A null or empty URL is read back as null, and
    characters not allowed in a URI are percent-encoded. A null id sorts lowest. Rows with the same
    id and payload are all written and share a record id. Other columns are not stored, and an
    empty input produces an archive with no bundles.
    """
    folder = create_output_dir(pages.sparkSession, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    html = coalesce("html", lit(""))
    content_hash = when(octet_length(html) >= min_revisit_bytes, unhex(sha2(html, 256)))
    df = pages.select(
        col("page_id").cast("long"),
        "url",
        html.alias("text"),
        content_hash.alias("content"),
    )
    duplicates = df.groupBy("content").agg(
        F.max("page_id").alias("response_id"), count("*").alias("n")
    )
    duplicates = stored(duplicates.where("n > 1"), "repeated-payloads")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _write_bundles(
            _build_records(batches, date), folder, frame_bytes, bundle_bytes
        )
        return (
            pa.RecordBatch.from_pylist(chunk, INDEX_SCHEMA)
            for chunk in batched(entries, 10_000)
        )

    df = skew_safe_join(df, duplicates, "content", "n")
    index = df.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA))
    with step_settings(pages.sparkSession):
        index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{path}/index")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all records as ``RECORD_SCHEMA`` rows. Revisit records have a null ``payload``.

    Frames are verified against their checksums and payloads against their digests.
    """
    folder = str(HadoopPath(spark, path))

    def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in _iter_rows(batches):
            with open_file(f"{folder}/{entry['bundle']}") as file:
                for frame in FrameReader(file):
                    yield pa.RecordBatch.from_pylist(
                        list(parse_records(frame)), RECORD_SCHEMA
                    )

    bundles = stored(read_index(spark, folder).select("bundle").distinct(), "bundles")
    bundles = bundles.repartitionByRange(max(bundles.count(), 1), "bundle")
    return bundles.mapInArrow(read_bundles, from_arrow_schema(RECORD_SCHEMA))


def fetch_records(record_ids: DataFrame, path: str) -> DataFrame:
    """Fetch records by ``record_id``, reading only the frames that contain them, once each."""
    folder = str(HadoopPath(record_ids.sparkSession, path))

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle, bundle_entries in groupby(
            _iter_rows(batches), itemgetter("bundle")
        ):
            with open_file(f"{folder}/{bundle}") as file:
                reader = FrameReader(file)
                for frame_index, entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader[frame_index]
                    records = [
                        next(parse_records(frame, entry["offset"])) for entry in entries
                    ]
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    entries = read_index(record_ids.sparkSession, folder).join(
        record_ids, "record_id", "left_semi"
    )
    entries = entries.repartition("bundle", "frame").sortWithinPartitions(
        "bundle", "frame"
    )
    return entries.mapInArrow(read_frames, from_arrow_schema(RECORD_SCHEMA))


def _build_records(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[tuple]:
    """Yield the page id, record id and serialized record for each page."""
    for batch in arrays.split_batches(batches):
        payloads = batch["text"].cast(pa.binary())
        columns = batch["page_id"], batch["url"], payloads, batch["response_id"]
        for page in zip(*(column.to_pylist() for column in columns)):
            yield page[0], *build_page_record(*page, date)


def _write_bundles(
    records: Iterator[tuple], folder: str, frame_bytes: int, bundle_bytes: int
) -> Iterator[dict]:
    """Write records and yield their index entries, rolling to a new bundle at ``bundle_bytes``."""
    for first_record in records:
        bundle = f"{new_attempt_name()}.warc.zst"
        with create_file(f"{folder}/{bundle}") as file:
            writer = FrameWriter(file, frame_bytes)
            for page_id, record_id, record in chain([first_record], records):
                yield dict(
                    zip(
                        INDEX_SCHEMA.names,
                        (record_id, page_id, bundle, *writer.add(record)),
                    )
                )
                if writer.written_bytes >= bundle_bytes:
                    break
            writer.finish()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)
