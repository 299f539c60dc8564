"""Tests for which inputs a cleaning run rescans after cleaning its records."""

from tests.building import (
    batch_body,
    make_expense,
    write_landing_file,
    lists,
    rows,
    sale,
)
from tillhouse.plans.cleaning import run_cleaning


def test_review_reports_do_not_rescan_batch_files(spark, tmp_path, caplog):
    unmatched_records = (
        sale(2, branch_id="BR-99"),
        make_expense(3, branch_id="BR-99"),
        sale(4, branch_id=None),
    )
    refund = sale(5, record_type="REFUND", branch_id="BR-98")
    write_landing_file(
        tmp_path,
        "a",
        batch_body(
            sale(1), make_expense(1), make_expense(1), *unmatched_records, refund
        ),
    )
    run = run_cleaning(spark, str(tmp_path), lists(spark))
    for output_df in (run.expenses, run.unknown_branches, run.duplicates, run.findings):
        assert not set(output_df.inputFiles()) & set(run.batches.inputFiles())
    assert rows(run.unknown_branches) == [(None, 1), ("BR-99", 2)]
    assert "lacks 2 branch ids of 3 records, most often 'BR-99'" in caplog.text
    duplicate_counts = rows(run.duplicates, "id_column", "duplicate_row_count")
    assert duplicate_counts == [("record_id", 1), ("transaction_id", 0)]
