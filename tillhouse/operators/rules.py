"""Row-level validation rules for the warehouse.

Each rule is a SQL predicate named after its column; a null result counts as a violation.
Validation adds ``broken_rules``, the names of all rules a row violates, and never drops rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, expr, lower, struct
from pyspark.sql.types import StructField, StructType

from tillhouse import schemas
from tillhouse.functions.sales import ALGEBRAIC, ESTIMATION_METHODS, MAX_AMOUNT
from tillhouse.functions.times import DATE_PATTERN, TIME_PATTERN
from tillhouse.operators.branches import with_branch_resolved
from tillhouse.operators.combine import skew_safe_join, union_all
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.ranking import rank_within_groups
from tillhouse.operators.records import nan_to_null
from tillhouse.sources.scratch import materialize

# Maps a sale's record id to its transaction id.
ID_MAPPING_SCHEMA = schemas.schema(
    record_id=schemas.STRING, transaction_id=schemas.STRING
)

_IS_UUID = r"record_id RLIKE r'\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z'"


def _is_parseable_sql(
    column: str, data_type: str = "TIMESTAMP_NTZ", pattern: str = TIME_PATTERN
) -> str:
    return (
        f"{column} RLIKE r'{pattern}' AND try_cast({column} AS {data_type}) IS NOT NULL"
    )


# Length, range and allowed-value constraints of the warehouse tables.
SALES_RULES = {
    "record_id": _IS_UUID,
    "transaction_id": "length(transaction_id) <= 20",
    "batch_id": "length(batch_id) <= 60",
    "membership_id": "membership_id IS NULL OR length(membership_id) <= 20",
    "order_channel": "order_channel IN ('ONLINE', 'PHONE', 'IN_STORE')",
    "order_subtotal": f"order_subtotal BETWEEN 0 AND {MAX_AMOUNT}",
    "discount_applied": "discount_applied IS NULL OR discount_applied BETWEEN 0 AND 1",
    "total_amount": f"total_amount BETWEEN 0 AND {MAX_AMOUNT}",
    "payment_method": "payment_method IN ('CASH', 'POS', 'TRANSFER')",
    "transaction_status": "transaction_status IN ('COMPLETED', 'FAILED')",
    "order_source": "order_source IN ('ONLINE', 'PHYSICAL')",
    "customer_arrival_time": _is_parseable_sql("customer_arrival_time"),
    "customer_departure_time": _is_parseable_sql("customer_departure_time"),
    "ingested_at": _is_parseable_sql("ingested_at"),
    "imputation_method": f"coalesce(imputation_method IN {(ALGEBRAIC, *ESTIMATION_METHODS)}, true)",
    "branch_id": "resolved",
    "record_id_reused": "reused IS NOT TRUE",
}
EXPENSE_RULES = {
    "record_id": _IS_UUID,
    "batch_id": "length(batch_id) <= 60",
    "expense_category": "length(expense_category) <= 50",
    "amount": f"amount BETWEEN 0 AND {MAX_AMOUNT}",
    "currency": "length(currency) <= 3",
    "raised_by": "length(raised_by) <= 100",
    "approved_by": "coalesce(length(approved_by) <= 100, approval_status != 'APPROVED', true)",
    "paid_by": "length(paid_by) <= 100",
    "approval_status": "approval_status IN ('APPROVED', 'PENDING', 'REJECTED')",
    "expense_date": _is_parseable_sql("expense_date", "DATE", DATE_PATTERN),
    "ingested_at": _is_parseable_sql("ingested_at"),
    "branch_id": "resolved",
}
BRANCH_RULES = {
    "branch_id": "length(branch_id) <= 10",
    "branch_name": "length(branch_name) <= 100",
    "city": "length(city) <= 100",
    "state": "length(state) <= 100",
    "address": "address IS NOT NULL",
    "branch_manager": "length(branch_manager) <= 100",
}
MENU_RULES = {"item_name": "length(item_name) <= 100"}


def is_valid() -> Column:
    return expr("size(broken_rules) = 0")


@dataclass(frozen=True)
class Validation:
    """Validated ``rows`` with their ``broken_rules``. Each row is either valid or quarantined."""

    rows: DataFrame

    @property
    def valid(self) -> DataFrame:
        return self.rows.filter(is_valid()).drop("broken_rules")

    @property
    def quarantined(self) -> DataFrame:
        """Rows that violate at least one rule, with all columns including ``broken_rules``."""
        return self.rows.filter(~is_valid())

    @property
    def rule_counts(self) -> DataFrame:
        """Number of rows that violate each rule."""
        return self.violations().groupBy("broken_rule").agg(count("*").alias("n_rows"))

    def violations(self, *key_columns: str) -> DataFrame:
        """Return one row per violation, with ``key_columns`` and the ``broken_rule``."""
        # A plain explode would make Spark re-evaluate all rules to filter out the valid rows.
        exploded_df = self.rows.select(
            *key_columns, explode_outer("broken_rules").alias("broken_rule")
        )
        return exploded_df.filter(col("broken_rule").isNotNull())

    def computed(self) -> "Validation":
        """Materialize the result so that multiple consumers do not recompute it."""
        return Validation(materialize(self.rows, "checked"))


def get_known_branch_ids(*tables: DataFrame) -> DataFrame:
    """Union the branch ids of the given tables, such as the registry and the stored branches."""
    return union_all(table.select("branch_id") for table in tables)


def validate_rows(
    df: DataFrame, rules: Mapping[str, str], aids: Sequence[str] = ()
) -> Validation:
    """Validate each row independently, then drop ``aids``, helper columns used only by the rules."""
    # Unlike array_compact, array_remove supports codegen, so the rules are code-generated too.
    checks_sql = ", ".join(
        f"if({predicate}, '', '{name}')" for name, predicate in rules.items()
    )
    broken_rules = expr(f"array_remove(array({checks_sql}), '')")
    return Validation(
        nan_to_null(df).withColumn("broken_rules", broken_rules).drop(*aids)
    )


def validate_sales(
    sales: DataFrame,
    existing_mappings: DataFrame,
    branches: DataFrame,
    order: Sequence[str],
    id_mappings: DataFrame | None = None,
    rules: Mapping[str, str] = SALES_RULES,
) -> Validation:
    """Validate cleaned sales, whose load order is given by the ``order`` columns.

    ``id_mappings`` is the result of ``deduplicate_id_mappings`` for these sales. Rules can use the
    sales columns and two helper columns: ``resolved`` (the branch exists in ``branches``) and
    ``reused`` (an earlier row or one of ``existing_mappings``, such as a stored sale, has the same
    record id but a different transaction id). A mapping with a ``place``, a struct of the ``order``
    columns, conflicts only with rows after that position.
    """
    id_mappings = (
        deduplicate_id_mappings(sales, order) if id_mappings is None else id_mappings
    )
    conflicts_df = materialize(
        _find_conflicting_record_ids(id_mappings, existing_mappings), "contested"
    )
    df = with_branch_resolved(sales, branches).withColumn(
        "contested_id", lower("record_id")
    )
    df = skew_safe_join(df, conflicts_df, "contested_id", "n_claims")
    is_reused = col("transaction_id").isNotNull() & (
        _position_struct(order) >= col("contested_from")
    )
    df = df.select(*sales.columns, "resolved", is_reused.alias("reused"))
    return validate_rows(df, rules, aids=["resolved", "reused"])


def validate_expenses(
    expenses: DataFrame, branches: DataFrame, rules: Mapping[str, str] = EXPENSE_RULES
) -> Validation:
    """Validate cleaned expenses. Rules can also use ``resolved`` (the branch is in ``branches``)."""
    return validate_rows(
        with_branch_resolved(expenses, branches), rules, aids=["resolved"]
    )


def select_id_mappings(sales: DataFrame, *keep: Column) -> DataFrame:
    """Select the lowercased record id and the transaction id of sales where both are non-null."""
    non_null_df = sales.dropna(subset=ID_MAPPING_SCHEMA.names)
    return non_null_df.select(
        lower("record_id").alias("record_id"), "transaction_id", *keep
    )


def deduplicate_id_mappings(sales: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return each distinct id mapping with its first position (``place``) and row count (``n``)."""
    grouped = select_id_mappings(sales, struct(*order).alias("place")).groupBy(
        ID_MAPPING_SCHEMA.names
    )
    return materialize(
        grouped.agg(F.min("place").alias("place"), count("*").alias("n")), "claims"
    )


def cast_to_table_schema(
    valid_df: DataFrame, table_schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast valid rows to a warehouse table's schema. Monetary amounts are rounded half up."""

    def build_cast_sql(field: StructField) -> str:
        if field.name == "record_id":
            return "lower(record_id)"
        if field.dataType == schemas.BOOLEAN:
            return f"coalesce({field.name}, false)"
        return f"CAST({field.name} AS {field.dataType.simpleString()})"

    return valid_df.selectExpr(
        *keep, *(f"{build_cast_sql(field)} AS {field.name}" for field in table_schema)
    )


def _position_struct(order: Sequence[str]) -> Column:
    return struct(struct(*order).alias("place"))


def _find_conflicting_record_ids(
    id_mappings: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Find record ids mapped to multiple transactions, and the position of the second transaction.

    From that position on, every row with the id conflicts with an earlier row. Only the first two
    mappings per id therefore matter, and each task drops the rest before the shuffle.
    """
    existing_df = stored_df.select(
        [
            name
            for name in stored_df.columns
            if name in (*ID_MAPPING_SCHEMA.names, "place")
        ]
    )
    existing_df = KeySet.of(id_mappings.select("record_id")).candidates(existing_df)
    combined_df = id_mappings.unionByName(existing_df, allowMissingColumns=True)
    # Conflicting ids are rare, so find them with one aggregation and sort only their mappings.
    transaction = struct("transaction_id")
    id_stats_df = combined_df.groupBy("record_id").agg(
        F.sum("n").alias("n_claims"),
        (F.min(transaction) != F.max(transaction)).alias("shared"),
    )
    conflicts_df = materialize(
        id_stats_df.filter("shared AND n_claims > 0").drop("shared"), "shared-ids"
    )
    # Stored mappings have a null position, which inside a struct sorts before all incoming ones.
    first_seen_df = (
        KeySet.of(conflicts_df.select("record_id"))
        .candidates(combined_df)
        .groupBy(col("record_id").alias("contested_id"), "transaction_id")
        .agg(F.min(struct("place")).alias("contested_from"))
    )
    ranked_df = rank_within_groups(
        first_seen_df, ["contested_from"], "claim", by=["contested_id"], top=2
    )
    first_conflict_df = ranked_df.filter(col("claim") == 2).select(
        "contested_id", "contested_from"
    )
    return first_conflict_df.join(
        conflicts_df.withColumnRenamed("record_id", "contested_id"), "contested_id"
    )
