"""Tests for the file sources. The corrupt file contents are synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.building import (
    NAN,
    batch_body,
    make_expense,
    write_landing_file,
    rows,
    sale,
    table,
)
from tillhouse import schemas
from tillhouse.operators.spelling import Menu
from tillhouse.sources import landing
from tillhouse.sources.csv_tables import append_csv, read_csv
from tillhouse.sources.json_archive import read_archive, write_archive
from tillhouse.sources.landing import PullWindow, read_batches
from tillhouse.sources.lists import ReferenceDataFolder
from tillhouse.sources.replay import split_into_ranges, restore_batch_files

BODY = batch_body(sale(1), make_expense(2))
NOON = datetime(2026, 6, 17, 12)


def test_batch_file_must_be_a_single_complete_json_object(spark):
    malformed = [
        "",
        " ",
        "null",
        "7",
        "oops",
        BODY[:-1],
        BODY[:-30],
        f"[{BODY}]",
        "{'records': []}",
    ]
    malformed += [BODY + suffix for suffix in ("x", "}", "]", "]}", BODY, f",{BODY}")]
    malformed += [
        BODY + suffix
        for suffix in ('],"x":[1', f'],"body":[{BODY}', ',{"batch_id":""}]}')
    ]
    empty = ["{}", '{"records": null}', '{"records": [], "unknown": {"whole": false}}']
    valid = [
        BODY,
        f"\n {BODY}\r\n",
        json.dumps(json.loads(BODY), indent=2, sort_keys=True),
    ]
    bodies = enumerate([*malformed, *empty, *valid])
    files = table(spark, "batch_files", [(f"{i:02}", NOON, body) for i, body in bodies])
    actual = rows(
        landing.parse_batches(files), "object_key", "file_status", "n_records"
    )
    expected = [("broken", 0)] * len(malformed) + [("empty", 0)] * 3 + [("ok", 2)] * 3
    assert [row[1:] for row in actual] == expected


def test_read_batches_includes_all_files_and_reports_malformed_ones(
    spark, tmp_path, caplog
):
    valid_key = write_landing_file(tmp_path, "a b+c%20é", BODY)
    empty_key = write_landing_file(tmp_path, "no bytes%", "", at="2026-06-17T14:00")
    truncated_key = write_landing_file(tmp_path, "cut", BODY[:-9])
    (tmp_path / "notes.txt").write_text("not a batch")
    batches = read_batches(spark, str(tmp_path))
    assert rows(landing.broken_files(batches)) == [
        (truncated_key, datetime(2026, 6, 17, 13)),
        (empty_key, datetime(2026, 6, 17, 14)),
    ]
    records = rows(
        landing.flatten_records(batches), "object_key", "record_pos", "record_type"
    )
    assert records == [(valid_key, 1, "SALE"), (valid_key, 2, "EXPENSE")]
    assert "2 broken" in caplog.text and truncated_key in caplog.text


def test_read_batches_includes_files_spark_treats_as_hidden(spark, tmp_path):
    names = [".c", "_b", "_late/d", "_x=1/e", "a"]
    keys = [write_landing_file(tmp_path, name, BODY) for name in names]
    write_landing_file(tmp_path, "_too early", BODY, at="2026-06-17T11:00")
    batches = read_batches(spark, str(tmp_path), PullWindow(NOON))
    assert rows(batches, "object_key", "n_records") == [(key, 2) for key in keys]


def test_read_batches_raises_without_batch_files_but_allows_empty_window(
    spark, tmp_path
):
    for folder in (tmp_path, tmp_path / "missing"):
        with pytest.raises(FileNotFoundError, match="no batch file"):
            read_batches(spark, str(folder))
    write_landing_file(tmp_path, "old", BODY)
    for window in (
        PullWindow(datetime(2027, 1, 1)),
        PullWindow.look_back(datetime(2027, 1, 1), 5),
    ):
        assert read_batches(spark, str(tmp_path), window).count() == 0


def test_look_back_includes_cutoff_and_prunes_day_partitions(spark, tmp_path):
    write_landing_file(tmp_path, "early", BODY, at="2026-06-16T11:59:59")
    write_landing_file(
        tmp_path, "late in an old folder", BODY, at="2026-06-17T10:00", day="2026-06-15"
    )
    expected_keys = [
        write_landing_file(tmp_path, "on the cutoff", BODY, at="2026-06-16T12:00"),
        write_landing_file(
            tmp_path, "after now", "", at="2026-06-18T09:00", day="2026-06-17"
        ),
    ]
    window = PullWindow.look_back(NOON, 1440)
    assert window.days == (date(2026, 6, 16), date(2026, 6, 17))
    assert (
        rows(read_batches(spark, str(tmp_path), window), "object_key") == expected_keys
    )
    before_cutoff = PullWindow(until=datetime(2026, 6, 16, 12))
    assert read_batches(spark, str(tmp_path), before_cutoff).count() == 1


def test_restore_preserves_file_contents_and_modification_times(spark, tmp_path):
    archived = [
        ("year=2026/month=06/day=17/a.json", NOON, "é\r\n🎂"),
        ("b c.json", NOON, ""),
    ]
    for _ in range(2):
        restore_batch_files(table(spark, "batch_files", archived), tmp_path.as_uri())
    assert len([path for path in tmp_path.rglob("*") if path.is_file()]) == 2
    assert [(tmp_path / key).read_bytes().decode() for key, _, _ in archived] == [
        "é\r\n🎂",
        "",
    ]
    assert rows(read_batches(spark, str(tmp_path)), "last_modified") == [NOON, NOON]


def test_restore_rejects_path_traversal_in_object_key(spark, tmp_path):
    archived = table(spark, "batch_files", [("../outside.json", NOON, "{}")])
    with pytest.raises(Exception, match="leads out of the landing folder"):
        restore_batch_files(archived, str(tmp_path / "landing"))
    assert not (tmp_path / "outside.json").exists()


def test_split_into_ranges_preserves_rows_and_order_without_splitting_ties(spark):
    df = spark.range(90).select((col("id") / 20).cast("long").alias("at"))
    chunks = [rows(chunk) for chunk in split_into_ranges(df, col("at"), 3)]
    assert len(chunks) == 3 and sum(chunks, []) == rows(df)
    assert all(earlier[-1] < later[0] for earlier, later in zip(chunks, chunks[1:]))


def test_csv_round_trips_edge_case_values(spark, tmp_path):
    texts = [None, "", " ", " a ", "a,b", '"', '""', "\\", 'a\\"', "\n", "a\r\nb"]
    texts += ["#x", "text", "🎂"]
    records = [(text, i, 0.1 + i * 1e-15, None, NOON) for i, text in enumerate(texts)]
    schema = "text string, at int, x double, flag boolean, t timestamp_ntz"
    df = spark.createDataFrame(records, schema)
    append_csv(df, str(tmp_path))
    append_csv(df.limit(0), str(tmp_path))
    assert rows(read_csv(spark, str(tmp_path), df.schema)) == rows(df)
    empty_as_null_df = read_csv(spark, str(tmp_path), df.schema, empty_as_null=True)
    assert rows(empty_as_null_df.filter("text IS NULL"), "at") == [0, 1]


@pytest.mark.parametrize(
    "content", ["item_name,menu_pos\n1,2\n", "menu_pos,item_name\none,fizz\n"]
)
def test_read_csv_fails_on_header_mismatch_or_malformed_row(spark, tmp_path, content):
    (tmp_path / "menu.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "menu.csv"), schemas.MENU_LIST).collect()


def test_menu_file_without_position_column_uses_line_order(spark, tmp_path):
    (tmp_path / "menu_list.csv").write_bytes(
        b"item_name\r\nRed Stew\r\nfizz\r\nred stew\r\n"
    )
    assert Menu.of(ReferenceDataFolder(spark, str(tmp_path))["menu_list"]).dishes == (
        "red stew",
        "fizz",
    )


def test_archive_writes_complete_valid_json_partitioned_by_type_and_day(
    spark, tmp_path
):
    sales = table(
        spark, "staged_sales", [sale(1, total_amount=NAN), sale(2, ingested_at="soon")]
    )
    write_archive(
        sales, table(spark, "staged_expenses", [make_expense()]), str(tmp_path)
    )
    files = {
        str(path.parent.relative_to(tmp_path)): path
        for path in tmp_path.rglob("part-*.json")
    }
    assert sorted(files) == [
        "record_type=EXPENSE/run_day=2026-06-17",
        "record_type=SALE/run_day=2026-06-17",
        "record_type=SALE/run_day=unknown",
    ]
    record = json.loads(files["record_type=SALE/run_day=2026-06-17"].read_text())
    assert list(record) == schemas.STAGED_SALES.names and record["total_amount"] is None
    archived_df = read_archive(spark, str(tmp_path), schemas.STAGED_SALES).filter(
        "run_day = 'unknown'"
    )
    assert rows(archived_df, *sales.columns) == rows(sales.filter("line_seq = 2"))
