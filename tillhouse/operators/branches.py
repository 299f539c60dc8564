"""Enrich and validate branch data, using the branch registry as the source of truth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tillhouse.functions.columns import holds, null_to_empty
from tillhouse.operators.combine import broadcast_if_small
from tillhouse.operators.records import is_expense, is_sale

DEFAULT_REGION = "Other"
REPAIRED_FIELDS = ("branch_name", "branch_manager")


class UnmappedStatesError(ValueError):
    """Raised when the registry has branches in states with no region mapping."""


def with_regions(
    registry: DataFrame, state_regions: DataFrame, strict: bool = False
) -> DataFrame:
    """Add ``region`` and ``state_mapped``. Unmapped states get 'Other', or raise if ``strict``."""
    if strict:
        unmapped = registry.select("state").subtract(state_regions.select("state"))
        states = [row.state for row in unmapped.orderBy("state").collect()]
        if states:
            raise UnmappedStatesError(f"no region is defined for the states {states}")
    return registry.join(state_regions, "state", "left").select(
        *registry.columns,
        coalesce("region", lit(DEFAULT_REGION)).alias("region"),
        col("region").isNotNull().alias("state_mapped"),
    )


def with_region_sizes(branches: DataFrame) -> DataFrame:
    """Add ``region_branches``, the number of branches in each branch's region."""
    return branches.withColumn(
        "region_branches", count("*").over(Window.partitionBy("region"))
    )


def with_branch_resolved(df: DataFrame, branches: DataFrame) -> DataFrame:
    """Add ``resolved``: whether the row's ``branch_id`` has an exact match in ``branches``."""
    known_ids = (
        branches.select("branch_id").distinct().withColumn("resolved", lit(True))
    )
    joined = df.join(broadcast_if_small(known_ids), "branch_id", "left")
    return joined.select(*df.columns, holds("resolved").alias("resolved"))


def repair_branches(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Overwrite any branch name and manager columns from the registry, and add ``resolved``.

    Tills send stale and incorrect names as well as nulls, so source values are always replaced.
    Rows with an unknown branch get nulls.
    """
    fields = [name for name in REPAIRED_FIELDS if name in df.columns]
    lookup = registry.select("branch_id", *fields, lit(True).alias("resolved"))
    joined = df.drop("resolved", *fields).join(
        broadcast_if_small(lookup), "branch_id", "left"
    )
    columns = [name for name in df.columns if name != "resolved"]
    return joined.select(*columns, holds("resolved").alias("resolved"))


def unresolved_branches(
    records: DataFrame, registry: DataFrame, position_col: str
) -> DataFrame:
    """The unknown branch ids, null as '', with their record counts and first ``position``."""
    first_position_col = f"first_{position_col}"
    branch_counts = records.groupBy("branch_id").agg(
        count_if(is_sale()).alias("n_sales"),
        count_if(is_expense()).alias("n_expenses"),
        F.min(position_col).alias(first_position_col),
    )
    return (
        branch_counts.join(registry.select("branch_id"), "branch_id", "left_anti")
        .groupBy(null_to_empty("branch_id"))
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.sum("n_expenses").alias("n_expenses"),
            F.min(first_position_col).alias(first_position_col),
        )
    )
