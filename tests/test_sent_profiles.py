"""Tests for profiling raw records before cleaning. The truncated file is synthetic."""

from tests.building import (
    batch_body,
    make_expense,
    write_landing_file,
    lists,
    rows,
    sale,
)
from tillhouse.operators import profiling
from tillhouse.plans.cleaning import run_cleaning


def test_raw_record_profiles_prune_unused_columns(spark, tmp_path, capsys):
    write_landing_file(
        tmp_path, "a", batch_body(sale(1), sale(2, total_amount=None), make_expense(3))
    )
    write_landing_file(
        tmp_path, "b", batch_body(sale(4, total_amount=7.0), sale(5, branch_name=None))
    )
    write_landing_file(tmp_path, "empty", batch_body())
    write_landing_file(tmp_path, "cut", "{")
    run = run_cleaning(spark, str(tmp_path), lists(spark))
    for profile_df in (run.formula_check, run.branch_scorecard, run.flagged_comparison):
        profile_df.explain("formatted")
        read_schemas = [
            line
            for line in capsys.readouterr().out.splitlines()
            if "ReadSchema" in line
        ]
        assert read_schemas and not any(
            "customer_arrival_time" in line for line in read_schemas
        )
    assert rows(run.formula_check, "n_checked", "n_match") == [(3, 2)]
    assert rows(run.branch_quality) == rows(profiling.branch_quality(run.records))
    raw_null_rates = rows(
        run.branch_scorecard, "sent_total_null_rate", "sent_name_null_rate"
    )
    assert raw_null_rates == [(0.25, 0.25)]
