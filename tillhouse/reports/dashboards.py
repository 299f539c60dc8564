"""DataFrames that back the dashboards. Each is built lazily on first access."""

from dataclasses import replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    when,
)

from tillhouse.functions.numbers import (
    percentage,
    safe_divide,
    rounded_ratio,
    sum_or_zero,
)
from tillhouse.functions.sales import (
    is_completed,
    is_discounted,
    is_failed,
    revenue,
    visit_seconds,
)
from tillhouse.operators.ranking import (
    with_category_shares,
    argmax_label,
    argmin_label,
    collect_top_labels,
    rank_within_groups,
)
from tillhouse.reports.customers import customer_kind
from tillhouse.reports.dishes import TOP_N_ITEMS
from tillhouse.reports.revenue import (
    ALL_BRANCHES,
    CHAIN_PREFIX,
    DEFAULT_TOP_N,
    display_name,
    cast_to_money,
)
from tillhouse.reports.selection import ReportFilter
from tillhouse.sources.tables import TableProvider

NOT_AVAILABLE = "N/A"

_REPORT_KEY = ["period", "branch_name"]


class Dashboard:
    """Base report on the branches and periods of a ``ReportFilter``. ``PARTS`` lists its tables."""

    PARTS: tuple[str, ...] = ()

    def __init__(
        self,
        tables: TableProvider,
        now: datetime,
        period: str | None = None,
        branch: str | None = None,
        chain_prefix: str = CHAIN_PREFIX,
    ):
        self.selection = ReportFilter(tables, now, period, branch)
        self.chain_prefix = chain_prefix

    @cached_property
    def branch_names(self) -> DataFrame:
        """Sorted branch names that a report can be filtered by."""
        return (
            self.selection.tables["wh_branches"]
            .select("branch_name")
            .orderBy("branch_name")
        )

    @cached_property
    def payments(self) -> DataFrame:
        return self._shares(self.selection.sales, "payment_method")

    def _shares(self, sales: DataFrame, category_col: str) -> DataFrame:
        counts = self.selection.totals(sales, [category_col], n_records=count("*"))
        return with_category_shares(counts, _REPORT_KEY, category_col)

    def _expenses(self) -> DataFrame:
        return self.selection.expense_totals([], expenses=F.sum("amount"))

    def _display(self, name_col: Column | str) -> Column:
        return display_name(name_col, self.chain_prefix)


class BranchReport(Dashboard):
    """Branch manager dashboard: summary metrics, best sellers, payments and imputed totals."""

    PARTS = (
        "summary",
        "revenue",
        "payments",
        "channels",
        "top_items",
        "imputation_methods",
    )

    @cached_property
    def summary(self) -> DataFrame:
        aggs = {
            "revenue": revenue(),
            "transactions": count("*"),
            "completed": count_if(is_completed()),
            "failed": count_if(is_failed()),
            "imputed_count": count_if("total_amount_imputed"),
        }
        top_payment = argmax_label("payment_method", "transactions")
        sales_metrics = (
            self.selection.totals(self.selection.sales, ["payment_method"], **aggs)
            .groupBy(_REPORT_KEY)
            .agg(*_sum_columns(*aggs), top_payment.alias("top_payment"))
        )
        top_item = self._dish_counts.groupBy(_REPORT_KEY).agg(
            argmax_label("item_name", "n_orders").alias("top_item")
        )
        report = (
            self.selection.rows()
            .join(sales_metrics, _REPORT_KEY, "left")
            .join(top_item, _REPORT_KEY, "left")
        )
        return _with_defaults(report).select(
            *_REPORT_KEY,
            cast_to_money(col("revenue")).alias("revenue"),
            "transactions",
            coalesce(safe_divide("revenue", "completed"), lit(0.0)).alias(
                "avg_order_value"
            ),
            "failed",
            "imputed_count",
            percentage("imputed_count", "transactions").alias("imputed_pct"),
            "top_payment",
            "top_item",
        )

    @cached_property
    def revenue(self) -> DataFrame:
        """Revenue for each selected branch with at least one completed sale."""
        branches = self.selection.per_branch(revenue=_revenue_or_null()).dropna()
        return branches.withColumn("revenue", cast_to_money(col("revenue")))

    @cached_property
    def channels(self) -> DataFrame:
        return self._shares(self.selection.sales, "order_channel")

    @cached_property
    def top_items(self) -> DataFrame:
        """Top menu items by order count."""
        order_by = [desc("n_orders"), "item_name"]
        return rank_within_groups(
            self._dish_counts, order_by, "item_rank", _REPORT_KEY, TOP_N_ITEMS
        )

    @cached_property
    def imputation_methods(self) -> DataFrame:
        imputed = self.selection.sales.filter(col("total_amount_imputed"))
        return self._shares(imputed, "imputation_method")

    @cached_property
    def _dish_counts(self) -> DataFrame:
        tables = self.selection.tables
        sale_items = self.selection.sales.join(tables["wh_sale_items"], "record_id")
        counts = self.selection.totals(
            sale_items, ["menu_item_id"], n_orders=count("*")
        )
        return counts.join(tables["wh_menu_items"], "menu_item_id").select(
            *_REPORT_KEY, "item_name", "n_orders"
        )


class RegionalReport(Dashboard):
    """Regional manager dashboard: revenue vs. expenses, membership, top and bottom branches."""

    PARTS = ("summary", "payments", "customers", "branch_names")

    @cached_property
    def summary(self) -> DataFrame:
        aggs = {
            "revenue": _revenue_or_null(),
            "members": count("membership_id"),
            "transactions": count("*"),
        }
        sales_metrics = (
            self.selection.under_headings(self.selection.per_branch(**aggs))
            .groupBy(_REPORT_KEY)
            .agg(
                *_sum_columns(*aggs),
                count("*").alias("branches_active"),
                self._display(argmax_label("own_name", "revenue")).alias("top_branch"),
                self._display(argmin_label("own_name", "revenue")).alias(
                    "bottom_branch"
                ),
            )
        )
        report = self.selection.rows().join(sales_metrics, _REPORT_KEY, "left")
        return _with_defaults(
            report.join(self._expenses(), "branch_name", "left")
        ).select(
            *_REPORT_KEY,
            cast_to_money(col("revenue")).alias("revenue"),
            cast_to_money(col("expenses")).alias("expenses"),
            "members",
            (col("transactions") - col("members")).alias("walk_ins"),
            percentage("members", "transactions").alias("membership_pct"),
            "branches_active",
            "top_branch",
            "bottom_branch",
        )

    @cached_property
    def customers(self) -> DataFrame:
        """Transaction counts and shares for members and walk-ins."""
        sales = self.selection.sales.withColumn("customer_kind", customer_kind())
        return self._shares(sales, "customer_kind")


class OperationsReport(Dashboard):
    """Operations dashboard: network-wide metrics, unless a branch is specified."""

    PARTS = ("summary", "rankings", "statuses", "expense_categories")

    def __init__(
        self,
        tables: TableProvider,
        now: datetime,
        period: str | None = None,
        branch: str | None = None,
        chain_prefix: str = CHAIN_PREFIX,
    ):
        super().__init__(tables, now, period, branch or ALL_BRANCHES, chain_prefix)

    @cached_property
    def summary(self) -> DataFrame:
        branch_label = self._display("branch_name")
        sales_metrics = self._placed_branches.groupBy("period").agg(
            *_sum_columns("revenue", "transactions", "failed", "visits", "seconds"),
            count("*").alias("branches_active"),
            collect_top_labels(branch_label, "top", DEFAULT_TOP_N).alias(
                "top_branches"
            ),
            collect_top_labels(branch_label, "bottom", DEFAULT_TOP_N).alias(
                "bottom_branches"
            ),
        )
        report = self.selection.rows().join(sales_metrics, "period", "left")
        avg_minutes = rounded_ratio("seconds", col("visits") * 60, 1)
        return _with_defaults(
            report.join(self._expenses(), "branch_name", "left")
        ).select(
            "period",
            cast_to_money(col("revenue")).alias("revenue"),
            cast_to_money(col("expenses")).alias("expenses"),
            "transactions",
            "branches_active",
            percentage("failed", "transactions").alias("failed_pct"),
            coalesce(avg_minutes, lit(0.0)).alias("avg_dwell_minutes"),
            coalesce("top_branches", array()).alias("top_branches"),
            coalesce("bottom_branches", array()).alias("bottom_branches"),
        )

    @cached_property
    def rankings(self) -> DataFrame:
        """Top and bottom branches with their revenue."""
        id_cols = ["period", "branch_name", "revenue"]
        ranks = self._placed_branches.unpivot(
            id_cols, ["top", "bottom"], "ranking", "place"
        )
        return ranks.filter(col("place") <= DEFAULT_TOP_N).select(
            "period",
            "ranking",
            "place",
            self._display("branch_name").alias("display_name"),
            cast_to_money(col("revenue")).alias("revenue"),
        )

    @cached_property
    def statuses(self) -> DataFrame:
        return self._shares(self.selection.sales, "transaction_status")

    @cached_property
    def expense_categories(self) -> DataFrame:
        counts = self.selection.expense_totals(
            ["expense_category"], n_records=count("*")
        )
        return with_category_shares(counts, ["branch_name"], "expense_category")

    @cached_property
    def _placed_branches(self) -> DataFrame:
        """Branch totals with top and bottom revenue ranks (null without a completed sale)."""
        branches = self.selection.per_branch(
            revenue=_revenue_or_null(),
            transactions=count("*"),
            failed=count_if(is_failed()),
            visits=count(visit_seconds()),
            seconds=F.sum(visit_seconds()),
        )
        sort_orders = {
            "top": desc_nulls_last("revenue"),
            "bottom": asc_nulls_last("revenue"),
        }
        for rank_col, order_by in sort_orders.items():
            branches = rank_within_groups(
                branches, [order_by, "branch_name"], rank_col, by=["period"]
            )
        has_revenue = col("revenue").isNotNull()
        return branches.withColumns(
            {rank_col: when(has_revenue, col(rank_col)) for rank_col in sort_orders}
        )


class PeriodReport(Dashboard):
    """Management dashboard: profit, discount usage, and revenue by payment method and channel.

    Reports at branch, region and network scope, or only on ``branch`` if one is given.
    """

    PARTS = ("summary",)

    # Maps each revenue breakdown column to the SQL predicate that selects its sales.
    _SPLITS = {
        "cash_revenue": "payment_method = 'CASH'",
        "pos_revenue": "payment_method = 'POS'",
        "transfer_revenue": "payment_method = 'TRANSFER'",
        "in_store_revenue": "order_channel = 'IN_STORE'",
        "online_revenue": "order_channel = 'ONLINE'",
        "phone_revenue": "order_channel = 'PHONE'",
        "imputed_revenue": "total_amount_imputed",
    }

    @cached_property
    def summary(self) -> DataFrame:
        report_filter = self.selection
        revenue_aggs = {"revenue": revenue()} | {
            name: sum_or_zero("total_amount", is_completed() & expr(condition))
            for name, condition in self._SPLITS.items()
        }
        sales_metrics = report_filter.per_branch(
            transactions=count("*"),
            discounted=count_if(is_discounted()),
            **revenue_aggs,
        )
        expenses = report_filter.spent_per_branch(expenses=F.sum("amount"))
        branches = report_filter.branches.withColumn(
            "period", explode(lit(report_filter.periods))
        )
        branches = (
            branches.join(sales_metrics, _REPORT_KEY, "left")
            .join(expenses, _REPORT_KEY, "left")
            .fillna(0)
        )
        grouped = self._under_scopes(branches).groupBy("period", "scope", "scope_name")
        return grouped.agg(
            sum_or_zero("transactions").alias("transactions"),
            *(
                cast_to_money(sum_or_zero(name)).alias(name)
                for name in (*revenue_aggs, "expenses")
            ),
            cast_to_money(sum_or_zero("revenue") - sum_or_zero("expenses")).alias(
                "profit"
            ),
            safe_divide(F.sum("discounted"), F.sum("transactions")).alias(
                "discount_usage_rate"
            ),
        )

    def _under_scopes(self, branches: DataFrame) -> DataFrame:
        """Expand each branch's metrics into one row per scope they roll up to."""
        if self.selection.branch not in (None, ALL_BRANCHES):
            return branches.selectExpr(
                "*", "'branch' AS scope", "branch_name AS scope_name"
            )
        stack_args = (
            f"'branch', branch_name, 'region', region, 'network', '{ALL_BRANCHES}'"
        )
        scoped = branches.selectExpr(
            "*", f"stack(3, {stack_args}) AS (scope, scope_name)"
        )
        # Emit the network rows even when there are no branches.
        network = replace(self.selection, branch=ALL_BRANCHES).rows()
        network = network.selectExpr(
            "period", "'network' AS scope", "branch_name AS scope_name"
        )
        return scoped.dropna(subset=["scope_name"]).unionByName(
            network, allowMissingColumns=True
        )


DASHBOARDS = {
    "branch": BranchReport,
    "regional": RegionalReport,
    "operations": OperationsReport,
    "management": PeriodReport,
}


def _revenue_or_null() -> Column:
    """Sum revenue, returning null if there are no completed sales so the branch stays unranked."""
    return F.sum(when(is_completed(), col("total_amount")))


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _with_defaults(df: DataFrame) -> DataFrame:
    return df.fillna(0).fillna(NOT_AVAILABLE)
