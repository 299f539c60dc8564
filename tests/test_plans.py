"""Regression tests for the physical plan properties that the jobs need in order to scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.building import rows
from tests.comparing import QUERIES
from tests.scaling import as_if_large, changed_settings
from tillhouse.operators import combine
from tillhouse.reports.dashboards import RegionalReport
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DataFolder

SHUFFLE_PATTERN = (
    r"\bExchange (?:hashpartitioning|rangepartitioning|RoundRobin|SinglePartition)"
)


@pytest.fixture
def plan(spark, data_root, capsys):
    """Return a function that captures the physical plan of a DataFrame or named query."""

    def explain(query, mode="simple"):
        if isinstance(query, str):
            query = QUERIES[query](spark, str(data_root / "sf0.01"))
        query.explain(mode)
        return capsys.readouterr().out

    return explain


def test_revenue_query_prunes_columns_and_pushes_down_status_filter(plan):
    physical_plan = plan("revenue_by_branch", "formatted")
    assert "EqualTo(transaction_status,COMPLETED)" in physical_plan
    assert (
        "struct<branch_id:string,total_amount:decimal(10,2),transaction_status:string>"
        in physical_plan
    )


def test_report_pushes_down_branch_and_period_filters(spark, data_root, plan):
    tables = DataFolder(spark, str(data_root / "sf0.01"))
    branch = tables["wh_branches"].first()
    report = RegionalReport(tables, datetime(2026, 6, 17), "1W", branch.branch_name)
    physical_plan = plan(report.summary, "formatted")
    assert f"EqualTo(branch_id,{branch.branch_id})" in physical_plan
    assert "GreaterThanOrEqual(customer_arrival_time,2026-06-10T00:00)" in physical_plan


@pytest.mark.parametrize(
    "name",
    ["order_items_cleaned", "item_correction_audit", "branch_repair", "enriched_sales"],
)
def test_row_level_cleaning_does_not_shuffle(plan, name):
    assert not re.search(SHUFFLE_PATTERN, plan(name))


@pytest.mark.parametrize(
    "name", ["corrected_orders", "typo_cutoff_sweep", "top_ordered_items"]
)
def test_order_queries_use_single_vectorized_udf_pass(plan, name):
    assert re.findall(r"\w+EvalPython", plan(name)) == ["ArrowEvalPython"]


def test_lookup_is_broadcast_only_within_size_limits(spark, plan):
    def explain_join(n_keys):
        lookup_df = combine.broadcast_if_small(
            spark.range(n_keys).withColumn("found", lit(True))
        )
        return plan(spark.range(1000).join(lookup_df, "id", "left"))

    with as_if_large(spark), pytest.MonkeyPatch.context() as patch:
        patch.setattr(combine, "MAX_BROADCAST_ROWS", 10)
        assert "BroadcastHashJoin" in explain_join(10)
        assert "Broadcast" not in explain_join(11)
        patch.setattr(combine, "MAX_BROADCAST_BYTES", 50)
        assert "Broadcast" not in explain_join(10)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_safe_join_spreads_hot_and_null_keys_across_partitions(spark, how):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    facts_df = spark.range(9000, numPartitions=8).select("id", join_key.alias("key"))
    lookup_df = materialize(
        facts_df.filter("key % 2 = 0").groupBy("key").count(), "table"
    )
    with as_if_large(spark), changed_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = combine.skew_safe_join(facts_df, lookup_df, "key", "count", how)
        assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))
        assert (
            max(rows(joined_df.groupBy(spark_partition_id()).count(), "count"))
            < 3000 / 4
        )
