import shlex

import pytest
from pyspark.sql.functions import lit

from tests.building import (
    as_stored,
    batch_body,
    make_expense,
    feed,
    write_landing_file,
    lists,
    rows,
    sale,
    table,
)
from tillhouse import cli
from tillhouse.plans.cleaning import CleaningRun
from tillhouse.sources.csv_tables import append_csv
from tillhouse.sources.store import TableStore


@pytest.fixture
def run(spark, tmp_path):
    """Write sample inputs and return a CLI runner that expands ``@`` to the temp directory."""
    for name, lookup_df in lists(spark).items():
        append_csv(lookup_df, f"{tmp_path}/lists/{name}.csv")
    write_landing_file(
        tmp_path / "landing", "old", batch_body(sale(1)), at="2026-06-16T13:00"
    )
    write_landing_file(
        tmp_path / "landing",
        "new",
        batch_body(sale(2, order_items="ifzz"), make_expense(3)),
    )
    feed(spark, sale(1), sale(2, transaction_id="T1")).write.parquet(f"{tmp_path}/feed")
    return lambda command: cli.main(
        shlex.split(command.replace("@", f"{tmp_path}/")), spark
    )


@pytest.fixture
def published(spark, tmp_path):
    return lambda store_dir: TableStore(spark, f"{tmp_path}/{store_dir}").snapshot()


def test_clean_load_report_and_delete(spark, run, published, tmp_path):
    run(
        "clean --landing @landing --lists @lists --output @out --minutes 60 --now 2026-06-17T13:30"
    )
    run("load --input @out --lists @lists --warehouse @wh --strict --guard")
    run("track-weekly-revenue --warehouse @wh")
    run(
        "report --audience branch --warehouse @wh --period 1W --now 2026-06-18 --output @report"
    )
    summary_df = spark.read.parquet(f"{tmp_path}/report/summary.parquet")
    assert rows(summary_df, "transactions", "top_item") == [(1, "fizz")]
    run(
        "sql --warehouse @wh --statement 'SELECT sum(quantity) FROM wh_sale_items' --output @units"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/units/result.parquet")) == [1]
    run("delete-sales --warehouse @wh --where total_amount>0")
    assert published("wh")["wh_sale_items"].isEmpty()
    assert published("wh")["weekly_revenue"].isEmpty()


def test_validate_reports_quarantined_rows_without_loading(spark, run, tmp_path):
    write_landing_file(
        tmp_path / "landing", "bad", batch_body(sale(4, payment_method="CARD"))
    )
    run("clean --landing @landing --lists @lists --output @out")
    run("validate --input @out --lists @lists --warehouse @wh --output @checked")

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/checked/{name}.parquet")

    assert rows(read_output("valid_sales"), "transaction_id") == ["T1", "T2"]
    assert rows(read_output("quarantined_sales"), "transaction_id") == ["T4"]
    assert rows(read_output("rule_counts")) == [("staged_sales", "payment_method", 1)]
    assert (
        read_output("quarantined_expenses").isEmpty() and not (tmp_path / "wh").exists()
    )


def test_clean_with_no_save_only_prints_findings(run, tmp_path, capsys):
    run(
        "clean --landing @landing --lists @lists --output @out --no-save --typo-cutoff 90"
    )
    assert "formula_match_rate" in capsys.readouterr().out
    assert not (tmp_path / "out").exists()


def test_clean_writes_every_report_in_full(spark, run, tmp_path):
    sales = (sale(100 + number, branch_id=f"N{number}") for number in range(70))
    write_landing_file(tmp_path / "landing", "many", batch_body(*sales))
    run("clean --landing @landing --lists @lists --output @out")
    [reports_dir] = (tmp_path / "out" / "reports").iterdir()
    assert sorted(path.stem for path in reports_dir.iterdir()) == sorted(
        CleaningRun.PARTS
    )
    report_names = "branch_quality", "branch_scorecard", "unknown_branches"
    row_counts = [
        spark.read.parquet(f"{reports_dir}/{name}.parquet").count()
        for name in report_names
    ]
    assert row_counts == [71, 71, 70]


def test_retry_matches_fixes_to_quarantined_rows_by_origin(
    spark, run, published, tmp_path
):
    write_landing_file(
        tmp_path / "landing", "bad", batch_body(sale(4, payment_method="CARD"))
    )
    run("poll --landing @landing --lists @lists --warehouse @wh --processed @done")
    fix_columns = {"payment_method": lit("POS"), "fix_seq": lit(1)}
    fixes_df = (
        published("wh")["quarantined_sales"]
        .drop("broken_rules")
        .withColumns(fix_columns)
    )
    append_csv(fixes_df, f"{tmp_path}/fixes.csv")
    run("retry --warehouse @wh --sale-fixes @fixes.csv")
    run("report --audience management --warehouse @wh --output @report")
    summary_df = spark.read.parquet(f"{tmp_path}/report/summary.parquet").filter(
        "pos_revenue > 0"
    )
    assert rows(summary_df, "scope", "revenue") == [
        ("branch", 300),
        ("network", 300),
        ("region", 300),
    ]


def test_poll_applies_expenses_only_and_since_filters(run, published):
    poll_command = (
        "poll --landing @landing --lists @lists --warehouse @wh --processed @done"
    )
    run(f"{poll_command} --expenses-only")
    assert (
        published("wh")["wh_sales"].count(),
        published("wh")["wh_expenses"].count(),
    ) == (0, 1)
    run(f"{poll_command} --since 2026-06-17T13:00Z")
    assert rows(published("wh")["wh_sales"], "transaction_id") == ["T2"]


def test_streams_process_available_data_and_terminate(spark, run, published, tmp_path):
    table(spark, "wh_sales", [as_stored(sale())]).write.parquet(f"{tmp_path}/sales")
    run("train --feed @feed --model @model")
    path_args = "--landing @landing --lists @lists --warehouse @wh --processed @done"
    run(f"stream-load {path_args} --model @model")
    run("stream-ingest --landing @landing --store @live")
    run("stream-scoring --landing @landing --model @model --store @live")
    run("stream-dedup --feed @feed --store @live")
    run("stream-weekly-revenue --feed @feed --store @live")
    run("stream-quality --feed @feed --lists @lists --store @live")
    run("stream-daily-revenue --sales @sales --warehouse @wh --store @live")
    snapshot = published("live")
    assert published("wh")["wh_sales"].count() == snapshot["sales"].count() == 2
    table_names = (
        "first_deliveries",
        "weekly_feed_revenue",
        "daily_branch_quality",
        "daily_region_revenue",
    )
    assert [snapshot[name].count() for name in table_names] == [1, 1, 1, 1]


def test_review_import_and_named_queries(run, published, data_root, capsys):
    run("quality-review --feed @feed --lists @lists --output @review")
    run(f"import-warehouse --data {data_root}/sf0.001 --warehouse @wh")
    run(f"query --name revenue_by_region --data {data_root}/sf0.001")
    stdout = capsys.readouterr().out
    assert "repeated_transaction" in stdout and "revenue_share" in stdout
    assert not published("wh")["wh_sales"].isEmpty()
    with pytest.raises(FileExistsError):
        run(f"import-warehouse --data {data_root}/sf0.001 --warehouse @wh")


def test_help_describes_each_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert (
        "revenue_by_region\n    How revenue is distributed" in stdout
        and "None" not in stdout
    )


@pytest.mark.parametrize(
    "line",
    [
        "report --audience branch --warehouse w --period 2W",
        "clean --landing l --lists m",
        "clean --landing l --lists m --no-save --minutes 5 --since 2026-06-17",
    ],
)
def test_rejects_invalid_arguments(spark, line):
    with pytest.raises(SystemExit):
        cli.main(line.split(), spark)
