import base64
import hashlib
import io
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted, generate_prose
from tillhouse.llm.seekable_zstd import FrameReader
from tillhouse.llm.warc import fetch_records, read_archive, read_index, write_archive
from tillhouse.llm.warc_records import build_page_record, parse_records

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including one whose payload looks like a WARC record header.
HTML = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    generate_prose(1, 200_000),
]
HTML += [f"<p>{generate_prose(n % 150, 60)}</p>" for n in range(200)] + [
    "<p>Not found</p>"
] * 150


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    rows = [(n, f"http://example.com/{n}", html) for n, html in enumerate(HTML)]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    captured_at = datetime(2026, 6, 1, tzinfo=UTC)
    write_archive(
        pages_df, str(archive_dir), captured_at, frame_bytes=3000, bundle_bytes=4000
    )
    return archive_dir


def test_deduplicates_payloads_with_revisit_records(spark, archive):
    last_id_by_html = {html or "": n for n, html in enumerate(HTML)}
    records = read_archive(spark, str(archive)).orderBy("page_id").collect()
    assert [record.page_id for record in records] == list(range(len(HTML)))
    for record, html in zip(records, HTML):
        payload = (html or "").encode()
        response = records[last_id_by_html[html or ""]]
        assert record.url == f"http://example.com/{record.page_id}"
        assert record.captured_at == "2026-06-01T00:00:00Z"
        assert record.payload_bytes == len(payload)
        assert base64.b32decode(record.payload_digest) == hashlib.sha1(payload).digest()
        actual = (
            record.record_type,
            record.refers_to,
            record.refers_to_record,
            record.payload,
        )
        if record is response:
            assert actual == ("response", None, None, payload)
        else:
            assert actual == ("revisit", response.page_id, response.record_id, None)


def test_index_and_seek_table_locate_every_record(spark, archive):
    entries = read_index(spark, str(archive)).collect()
    assert any(entry.frame > 0 and entry.offset > 0 for entry in entries)
    for entry in entries:
        with open(archive / entry.bundle, "rb") as file:
            frame = FrameReader(file)[entry.frame]
        assert next(parse_records(frame, entry.offset))["record_id"] == entry.record_id


def test_standard_zstd_decoder_reads_bundle_as_single_stream(archive):
    bundle = max(
        archive.glob("*.warc.zst"), key=lambda path: len(FrameReader(path.open("rb")))
    )
    stream = zstandard.ZstdDecompressor().stream_reader(
        bundle.open("rb"), read_across_frames=True
    )
    assert stream.read() == b"".join(FrameReader(bundle.open("rb")))


def test_fetches_records_by_id(spark, archive):
    expected_df = read_archive(spark, str(archive)).filter("page_id % 7 = 0")
    fetched_df = fetch_records(expected_df.select("record_id"), str(archive))
    assert collect_sorted(fetched_df, *expected_df.columns) == collect_sorted(
        expected_df, *expected_df.columns
    )


def test_detects_corrupt_record_and_truncated_bundle(archive):
    # The record and the bundle are corrupted on purpose.
    record = build_page_record(1, None, b"payload", None, "2026-06-01T00:00:00Z")[1]
    with pytest.raises(ValueError, match="damaged"):
        list(parse_records(record.replace(b"payload\r\n", b"paylord\r\n")))
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(io.BytesIO(next(archive.glob("*.warc.zst")).read_bytes()[:-1]))


def test_handles_edge_case_rows_small_payloads_and_column_collisions(
    spark, tmp_path, any_size
):
    rows = [
        (None, None, "shared"),
        (0, "", "shared"),
        (0, "", "shared"),
        (1, "a b\r\nX: é", "no"),
    ]
    pages_df = spark.createDataFrame([*rows, (2, "u", "no")], PAGES_SCHEMA).withColumn(
        "text", lit(1)
    )
    write_archive(pages_df, str(tmp_path / "w"), min_revisit_bytes=3)
    records_df = read_archive(spark, str(tmp_path / "w"))
    assert collect_sorted(records_df, "page_id", "url", "record_type", "refers_to") == [
        (None, None, "revisit", 0),
        (0, None, "response", None),
        (0, None, "response", None),
        (1, "a%20b%0D%0AX:%20%C3%A9", "response", None),
        (2, "u", "response", None),
    ]


def test_handles_empty_input(spark, tmp_path):
    write_archive(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "w"))
    assert read_archive(spark, str(tmp_path / "w")).collect() == []
