import csv
from datetime import date

import pytest

from tests.building import (
    batch_body,
    make_expense,
    write_landing_file,
    lists,
    rows,
    sale,
    table,
)
from tillhouse import schemas
from tillhouse.plans import cleaning, warehouse
from tillhouse.plans.audit import LoadAudit
from tillhouse.sources.landing import PullWindow
from tillhouse.sources.store import MAX_SMALL_FILES


def collect_warehouse_tables(store):
    tables = store.snapshot()
    return {name: rows(tables[name]) for name in schemas.WAREHOUSE_TABLES}


def dishes(store):
    tables = store.snapshot()
    items_df = tables["wh_sale_items"].join(tables["wh_menu_items"], "menu_item_id")
    return rows(items_df, "record_id", "item_name", "quantity")


@pytest.fixture
def landed(tmp_path):
    landing_dir = tmp_path / "landing"
    sales = [
        sale(1, order_items="ifzz(x2)", branch_name=None),
        sale(2, total_amount=None, discount_applied=0.25),
        sale(3, total_amount=None, discount_applied=None, order_subtotal=10.0),
        sale(4, branch_id="BR-77", order_items=" "),
    ]
    write_landing_file(
        landing_dir,
        "first",
        batch_body(*sales, make_expense(5), sale(6, record_type="TEST")),
    )
    write_landing_file(
        landing_dir,
        "second",
        batch_body(sale(1, transaction_status="FAILED")),
        at="2026-06-17T14:00",
    )
    write_landing_file(landing_dir, "broken", "{")
    return str(landing_dir)


def test_cleaning_run_produces_tables_counters_and_profiles(spark, landed, caplog):
    run = cleaning.run_cleaning(spark, landed, lists(spark))
    assert run.counters.first() == (3, 1, 7, 5, 1, 1, 1, 1, 3, 1.0, 1)
    imputed_df = run.sales.filter("total_amount_imputed")
    assert rows(imputed_df, "transaction_id", "total_amount", "imputation_method") == [
        ("T2", 75.0, "algebraic"),
        ("T3", 100.0, "branch_median_fallback"),
    ]
    assert rows(run.expenses, "branch_name") == ["Brindlepot North"]
    assert run.branch_quality.first()[:4] == ("BR-01", 4, 0.5, 0.25)
    assert rows(run.duplicates, "example_ids") == [[], ["T1"]]
    assert rows(run.findings, "transaction_id", "finding") == [
        ("T4", "empty_completed_order")
    ]
    assert rows(run.unknown_branches) == [("BR-77", 1)]
    rate_columns = (
        "sent_total_null_rate",
        "total_amount_null_rate",
        "branch_name_null_rate",
    )
    assert rows(run.branch_scorecard, *rate_columns) == [
        (0.0, 0.0, 1.0),
        (0.5, 0.0, 0.0),
    ]
    assert all(getattr(run, output_name).collect() for output_name in run.PARTS)
    assert "BR-77" in caplog.text and "broken.json" in caplog.text


def test_cleaning_run_is_empty_when_all_files_are_malformed(spark, tmp_path):
    write_landing_file(tmp_path, "nothing", "")
    counters = cleaning.run_cleaning(
        spark, str(tmp_path), lists(spark)
    ).counters.first()
    assert counters == (1, 1, *[0] * 9)


def test_load_audit_validates_reference_tables(spark):
    tables = {name: table(spark, name, []) for name in schemas.TABLES}
    tables["branch_registry"] = table(
        spark, "branch_registry", [("B" * 11, *"name", None)]
    )
    tables["menu_list"] = table(spark, "menu_list", [(1, "é" * 100), (2, "é" * 101)])
    assert rows(LoadAudit(tables).rule_counts) == [
        ("branch_registry", "branch_id", 1),
        ("branch_registry", "branch_manager", 1),
        ("menu_list", "item_name", 1),
    ]


def test_file_count_stays_bounded_over_many_small_loads(spark, store):
    registry_df = lists(spark)["branch_registry"]
    for i in range(20):
        draft = store.draft().ensure(schemas.WAREHOUSE_TABLES)
        expenses = [make_expense(i)]
        prepared_load = warehouse.prepare_expenses_load(
            draft, table(spark, "staged_expenses", expenses), registry_df
        )
        warehouse.load_expenses(draft, prepared_load)
        tables = draft.publish()
        assert max(len(tables.files(name)) for name in tables) <= MAX_SMALL_FILES
    assert tables["wh_expenses"].count() == 20
