"""Compare every query with its reference SQL and check the properties of approximate results."""

import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.comparing import (
    EXACT_COLUMNS,
    QUERIES,
    WHOLE_RESULTS,
    assert_matches_sql,
    run_reference_sql,
)
from tests.odd_data import generate_edge_case_tables, write_tables
from tests.scaling import as_if_large
from tillhouse.queries.quality_sql import FIELD_PROFILE
from tillhouse.queries.shared_sql import FEED_SALES

APPROXIMATE_QUERIES = {
    "field_profile_approx",
    "branch_median_approx",
    "subtotal_fence_approx",
}
# A full read of a landing directory with no files raises instead of returning an empty result.
QUERIES_REQUIRING_BATCH_FILE = {
    "batch_records_flattened",
    "raw_feed_report",
    "clean_sales_run",
    "clean_expenses_run",
    "clean_run_summary",
    "clean_run_branch_quality",
    "clean_run_findings",
}
FEATURES = ("branch_id", "order_channel", "payment_method", "n_items")


class QueryResults:
    """Results of all queries on one dataset, run concurrently because small queries mostly wait."""

    def __init__(self, spark, folder):
        def run_query(query):
            df = query(spark, str(folder))
            return df.columns, df.collect()

        self.folder = folder
        with ThreadPoolExecutor(6) as pool:
            self.runs = {
                name: pool.submit(run_query, query)
                for name, query in reversed(QUERIES.items())
            }

    def __getitem__(self, name):
        return self.runs[name].result()[1]

    def was_refused(self, name) -> bool:
        """Return whether the query lacks a required batch file, asserting that it raised if so."""
        if name not in QUERIES_REQUIRING_BATCH_FILE or self["batch_provenance"]:
            return False
        with pytest.raises(FileNotFoundError, match="no batch file"):
            self.runs[name].result()
        return True

    def sales(self, select_sql: str) -> list[tuple]:
        return run_reference_sql(self.folder, f"WITH {FEED_SALES} {select_sql}")[1]


@pytest.fixture(scope="module", params=["sample", "odd", "odd as if large", "empty"])
def results(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return QueryResults(spark, data_root / "sf0.01")
    folder = tmp_path_factory.mktemp("data")
    write_tables(
        folder, {} if request.param == "empty" else generate_edge_case_tables(seed=1)
    )
    with as_if_large(spark) if request.param == "odd as if large" else nullcontext():
        return QueryResults(spark, folder)


def is_within_rank_tolerance(estimate, values, quantile, tolerance):
    sorted_values, n = sorted(values), len(values)
    low = math.floor((quantile - tolerance) * n)
    high = math.ceil((quantile + tolerance) * n) + 1
    return sorted_values[max(low, 1) - 1] <= estimate <= sorted_values[min(high, n) - 1]


@pytest.mark.parametrize("name", [*WHOLE_RESULTS, *EXACT_COLUMNS])
def test_query_matches_reference_sql(results, name):
    if not results.was_refused(name):
        assert_matches_sql(*results.runs[name].result(), name, results.folder)


@pytest.mark.parametrize("name", ["regression_imputation"])
def test_predictions_depend_only_on_features_and_stay_in_range(results, name):
    [(min_total, max_total)] = results.sales(
        "SELECT min(known), max(known) FROM sales"
        " WHERE branch_id || order_channel || payment_method IS NOT NULL"
    )
    predictions = {}
    for row in results[name]:
        assert row.imputation_method == "regression"
        assert min_total <= row.total_amount <= max_total
        features = tuple(row[feature] for feature in FEATURES)
        assert predictions.setdefault(features, row.total_amount) == row.total_amount


def test_random_forest_beats_median_baseline_with_enough_training_data(results):
    [metrics] = results["regression_holdout_error"]
    assert (metrics.model_mae is None) == (metrics.n_train == 0)
    if metrics.n_train >= 5000:
        assert metrics.model_mae < 0.85 * metrics.median_mae


@pytest.mark.parametrize(
    "name",
    ["clean_sales_run", "clean_run_findings", "scheduled_clean_and_load"],
)
def test_only_totals_without_an_exact_value_are_estimated(results, name):
    for row in [] if results.was_refused(name) else results[name]:
        is_estimated = row.imputation_method in ("regression", "branch_median_fallback")
        assert row.total_amount is not None
        assert row.exact_total == (None if is_estimated else row.total_amount)


def test_counters_match_cleaned_sales(results):
    if results.was_refused("clean_run_summary"):
        return
    [counters] = results["clean_run_summary"]
    flagged = [
        row for row in results["clean_sales_run"] if row.imputation_flagged_implausible
    ]
    assert counters.n_implausible == len(flagged)
    assert all(row.total_amount_imputed for row in flagged)


def test_new_menu_items_get_unique_ids_above_existing_max(results):
    menu = results["insert_menu_items"]
    max_id = max((row.stored_id for row in menu if not row.is_new), default=0)
    assert len({row.menu_item_id for row in menu}) == len(menu)
    for row in menu:
        assert (
            row.menu_item_id > max_id
            if row.is_new
            else row.menu_item_id == row.stored_id
        )


def test_sale_item_upsert_preserves_existing_ids_and_assigns_unique_new_ids(results):
    items = results["upsert_sale_items"]
    _, stored_keys = run_reference_sql(
        results.folder, "SELECT * EXCLUDE quantity FROM wh_sale_items"
    )
    preserved_keys = {
        (row.sales_item_id, row.record_id, row.menu_item_id)
        for row in items
        if not row.is_new
    }
    assert preserved_keys == set(stored_keys)
    assert len({row.sales_item_id for row in items}) == len(items)


def test_approx_distinct_counts_are_within_tolerance(results):
    exact = {
        (row[0], row[1]): row
        for row in run_reference_sql(results.folder, FIELD_PROFILE)[1]
    }
    profile = results["field_profile_approx"]
    assert sorted((row.record_type, row.column_name) for row in profile) == sorted(
        exact
    )
    for row in profile:
        _, _, _, null_count, _, distinct_count, *_ = exact[
            row.record_type, row.column_name
        ]
        assert row.null_count == null_count
        assert abs(row.approx_distinct - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_approx_medians_are_within_rank_tolerance(results):
    totals_by_branch = defaultdict(list)
    known_totals = results.sales(
        "SELECT branch_id, known FROM sales WHERE known IS NOT NULL"
    )
    for branch, total in known_totals:
        totals_by_branch[branch].append(total)
    all_totals = [
        total for branch_totals in totals_by_branch.values() for total in branch_totals
    ]
    medians = results["branch_median_approx"]
    assert sorted(row.branch_id for row in medians) == sorted(
        set(totals_by_branch) - {None}
    )
    for row in medians:
        assert row.n_totals == len(totals_by_branch[row.branch_id])
        assert is_within_rank_tolerance(
            row.branch_median, totals_by_branch[row.branch_id], 0.5, 0.01
        )
        assert is_within_rank_tolerance(row.network_median, all_totals, 0.5, 0.01)


def test_approx_iqr_fence_is_within_rank_tolerance_with_exact_counts(results):
    subtotal_rows = results.sales(
        "SELECT order_subtotal FROM sales WHERE order_subtotal IS NOT NULL"
    )
    subtotals = [subtotal for (subtotal,) in subtotal_rows]
    [fence] = results["subtotal_fence_approx"]
    if not subtotals:
        assert tuple(fence) == (0, 0, None, None, None, 0)
        return
    assert is_within_rank_tolerance(fence.q1, subtotals, 0.25, 0.005)
    assert is_within_rank_tolerance(fence.q3, subtotals, 0.75, 0.005)
    assert fence.upper_fence == fence.q3 + 3 * (fence.q3 - fence.q1)
    assert fence.n_subtotals == len(subtotals)
    assert fence.n_non_positive == sum(subtotal <= 0 for subtotal in subtotals)
    assert fence.n_implausibly_large == sum(
        subtotal > fence.upper_fence for subtotal in subtotals
    )
