from datetime import date

import pytest

from tests.building import NAN, make_expense, feed, lists, rows, sale
from tillhouse.operators import branches, plausibility, profiling
from tillhouse.operators.plausibility import SubtotalFence
from tillhouse.operators.splitting import split_feed
from tillhouse.plans.review import run_review


def test_split_feed_keeps_only_populated_columns_per_record_type(spark, caplog):
    untyped_record = sale(3, record_type=None)
    records_df = feed(
        spark, sale(1, amount=NAN, membership_id=""), make_expense(2), untyped_record
    )
    split = split_feed(records_df)
    assert (
        "membership_id" in split.sales.columns and "amount" not in split.sales.columns
    )
    assert (
        "amount" in split.expenses.columns
        and "branch_name" not in split.expenses.columns
    )
    assert (rows(split.sales, "feed_seq"), rows(split.expenses, "feed_seq")) == (
        [1],
        [2],
    )
    assert split.n_neither == 1 and "neither" in caplog.text


def test_repair_branches_overwrites_source_values_and_is_idempotent(spark, any_size):
    registry_df = lists(spark)["branch_registry"]
    branch_ids = ("BR-02", "br-01", None)
    raw_df = feed(
        spark, *(sale(i, branch_id=branch) for i, branch in enumerate(branch_ids, 1))
    )
    repaired_df = branches.repair_branches(raw_df, registry_df)
    assert repaired_df.columns == [*raw_df.columns, "resolved"]
    assert rows(
        repaired_df, "feed_seq", "branch_name", "branch_manager", "resolved"
    ) == [
        (1, "Brindlepot South", "Bo Lind", True),
        (2, None, None, False),
        (3, None, None, False),
    ]
    assert rows(branches.repair_branches(repaired_df, registry_df)) == rows(repaired_df)


def test_strict_region_mapping_reports_unmapped_states(spark):
    registry_df = lists(spark)["branch_registry"]
    regions_df = lists(spark)["state_regions"]
    assert rows(branches.with_regions(registry_df, regions_df), "region") == [
        "Metro",
        "Other",
        "West",
    ]
    with pytest.raises(branches.UnmappedStatesError, match="Farshire"):
        branches.with_regions(registry_df, regions_df, strict=True)
    mapped_df = registry_df.filter("state <> 'Farshire'")
    assert branches.with_regions(mapped_df, regions_df, strict=True).count() == 2


def test_field_profile_supports_any_column_type(spark):
    df = spark.createDataFrame(
        [(True, 2**60, -0.0, "", date(2026, 1, 1)), (False, 2**60 + 1, 0.0, None, None)]
        * 2,
        "flag boolean, count long, zero double, text string, day date",
    )
    assert rows(profiling.field_profile(df)) == [
        ("count", "bigint", 0, 0.0, 2, 2.0**60, 2.0**60),
        ("day", "date", 2, 0.5, 1, None, None),
        ("flag", "boolean", 0, 0.0, 2, 0.0, 1.0),
        ("text", "string", 2, 0.5, 1, None, None),
        ("zero", "double", 0, 0.0, 1, 0.0, 0.0),
    ]


def test_null_ids_are_not_counted_as_duplicates(spark):
    ids = [None] * 9 + list("gg" "ff" "eee" "dd" "cc" "bb" "a") + ["A"]
    summary_df = profiling.duplicate_summary(
        spark.createDataFrame(zip(ids), "key string"), "key"
    )
    assert summary_df.first() == ("key", 24, 8, 6, 7, ["e", "b", "c", "d", "f"])


@pytest.mark.parametrize(
    "subtotals, anomalies",
    [
        ([10.0, 11.0, 12.0, 13.0, 19.0, None], []),
        ([10.0, 11.0, 12.0, 13.0, 19.01], [(19.01, "implausibly_large", 19.0)]),
        ([-1.0, *[5.0] * 7, 1e9], [(-1.0, "non_positive", 1e9)]),
        ([None], []),
    ],
)
def test_detects_subtotal_outliers(spark, any_size, subtotals, anomalies):
    sales_df = feed(spark, *(sale(order_subtotal=subtotal) for subtotal in subtotals))
    anomalies_df = plausibility.subtotal_anomalies(
        sales_df, SubtotalFence.exact(sales_df)
    )
    assert rows(anomalies_df, "order_subtotal", "reason", "upper_fence") == anomalies


def test_review_writes_flagged_sales_for_each_finding(spark, tmp_path):
    records_df = feed(
        spark,
        sale(1),
        sale(2, transaction_id="T1", total_amount=None),
        sale(3, transaction_id=None, order_items="ifzz"),
        sale(4, transaction_id=None, order_items=" "),
        make_expense(5, branch_id="BR-77"),
    )
    findings_df = run_review(records_df, lists(spark), str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/sales"), "finding", "feed_seq") == [
        ("empty_completed_order", 4),
        ("item_typo", 3),
        ("missing_total", 2),
        ("repeated_transaction", 2),
    ]
    assert rows(findings_df, "n_found", "share") == [(0, 0.0)] * 6 + [(1, 0.25)] * 4
    assert rows(spark.read.parquet(f"{tmp_path}/findings")) == rows(findings_df)


def test_crosstab_supports_high_cardinality_order_source(spark):
    dimension_exprs = "string(id % 2) AS order_channel", "string(id) AS order_source"
    sales_df = spark.range(10_001).selectExpr(*dimension_exprs)
    cell_counts_df = (
        plausibility.channel_source_crosstab(sales_df).groupBy("n_sales").count()
    )
    assert rows(cell_counts_df) == [(0, 10_001), (1, 10_001)]


def test_duplicate_check_reports_missing_id_column(spark):
    checks = [
        profiling.duplicate_check(spark.range(3), name).first()
        for name in ("id", "key")
    ]
    assert [(check.present, check.distinct_ids) for check in checks] == [
        (True, 3),
        (False, 0),
    ]
