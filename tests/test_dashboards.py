from datetime import datetime

import pytest

from tests.building import BRANCHES, as_stored, make_expense, rows, sale, table, uuid
from tillhouse.reports.dashboards import (
    DASHBOARDS,
    BranchReport,
    OperationsReport,
    RegionalReport,
)

NOW = datetime(2026, 6, 17, 15)
NORTH, SOUTH, EAST = (branch[1] for branch in BRANCHES)
ALL_BRANCHES = "All branches"


@pytest.fixture(scope="module")
def tables(spark):
    imputation_fields = {"total_amount_imputed": True, "imputation_method": "algebraic"}
    sales = [
        sale(1, membership_id="", **imputation_fields),
        sale(2, customer_arrival_time="2026-06-10T15:00:00Z", payment_method="POS"),
        sale(3, customer_arrival_time="2026-06-10T14:59:59Z", order_channel="PHONE"),
        sale(4, branch_id="BR-02", total_amount=200.0),
        sale(5, branch_id="BR-06", transaction_status="FAILED"),
    ]
    records_by_table = {
        "wh_branches": [(*branch, "Metro") for branch in BRANCHES],
        "wh_menu_items": [(1, "red stew"), (2, "fizz")],
        "wh_sales": map(as_stored, sales),
        "wh_sale_items": [(1, uuid(1), 1, 9), (2, uuid(1), 2, 1), (3, uuid(3), 1, 1)],
        "wh_expenses": map(
            as_stored, [make_expense(1), make_expense(2, branch_id="BR-02", amount=5.0)]
        ),
    }
    return {
        name: table(spark, name, records) for name, records in records_by_table.items()
    }


@pytest.mark.parametrize("dashboard", DASHBOARDS.values())
def test_rejects_unknown_periods_and_branches(tables, dashboard):
    with pytest.raises(ValueError, match="unknown period '2W'"):
        dashboard(tables, NOW, "2W")
    with pytest.raises(ValueError, match="unknown branch"):
        dashboard(tables, NOW, "All", "Nowhere").summary.collect()


@pytest.mark.parametrize("dashboard", [BranchReport, RegionalReport])
@pytest.mark.parametrize(
    "period, branch", [("1W", NORTH), ("Today", ALL_BRANCHES), ("All", EAST)]
)
def test_filtered_summary_matches_row_in_full_report(tables, dashboard, period, branch):
    expected = [
        row
        for row in dashboard(tables, NOW).summary.collect()
        if row[:2] == (period, branch)
    ]
    assert dashboard(tables, NOW, period, branch).summary.collect() == expected != []


def test_branch_report_tables(tables):
    report = BranchReport(tables, NOW, "1W", NORTH)
    assert report.summary.first() == (
        "1W",
        NORTH,
        200,
        2,
        100.0,
        0,
        1,
        50.0,
        "CASH",
        "fizz",
    )
    assert rows(report.revenue) == [("1W", NORTH, 200)]
    assert rows(report.payments, "payment_method", "share_pct") == [
        ("CASH", 50.0),
        ("POS", 50.0),
    ]
    assert rows(report.channels, "order_channel", "n_records") == [("IN_STORE", 2)]
    assert rows(report.top_items, "item_rank", "item_name") == [
        (1, "fizz"),
        (2, "red stew"),
    ]
    assert rows(report.imputation_methods, "imputation_method", "n_records") == [
        ("algebraic", 1)
    ]


def test_regional_report_tables(tables):
    report = RegionalReport(tables, NOW, "1W", ALL_BRANCHES)
    assert report.summary.first() == (
        "1W",
        ALL_BRANCHES,
        400,
        55,
        1,
        3,
        25.0,
        3,
        "North",
        "North",
    )
    shares = rows(report.customers, "customer_kind", "share_pct")
    assert shares == [("Members", 25), ("Walk-ins", 75)]
    assert [name for (name,) in report.branch_names.collect()] == [EAST, NORTH, SOUTH]


def test_operations_report_ranks_only_branches_with_revenue(tables):
    report = OperationsReport(tables, NOW, "Today")
    top_branches = ["South", "North"]
    assert report.summary.first() == (
        "Today",
        300,
        55,
        3,
        3,
        33.3,
        30.0,
        top_branches,
        top_branches[::-1],
    )
    assert rows(report.rankings, "ranking", "place", "display_name", "revenue") == [
        ("bottom", 1, "North", 100),
        ("bottom", 2, "South", 200),
        ("top", 1, "South", 200),
        ("top", 2, "North", 100),
    ]
    assert rows(report.statuses, "share_pct") == [33.3, 66.7]
    assert rows(report.expense_categories, "expense_category", "n_records") == [
        ("PRODUCE", 2)
    ]
    failed_only_report = OperationsReport(tables, NOW, "All", EAST)
    assert failed_only_report.summary.first()[1:] == (0, 0, 1, 1, 100, 30, [], [])
