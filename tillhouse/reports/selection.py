"""Branch and period filters for dashboards.

Periods are nested, so sales are pre-aggregated by branch and by the narrowest period containing
them. Only these partial aggregates are then rolled up to the wider periods and the network total,
so a report scans the sales once, however many branches and periods it covers.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from tillhouse import schemas
from tillhouse.functions.columns import alias_columns
from tillhouse.functions.times import naive_utc, time_literal
from tillhouse.reports.revenue import ALL_BRANCHES
from tillhouse.sources.tables import TableProvider, create_local_dataframe

_LOOKBACK_DAYS = {"1W": 7, "1M": 30, "3M": 90}
# Ordered from narrowest to widest.
PERIODS = ("Today", *_LOOKBACK_DAYS, "All")


def get_period_start(period: str, now: datetime) -> datetime | None:
    """Return the period's inclusive lower bound on arrival time, or None for 'All'."""
    if period not in PERIODS:
        raise ValueError(
            f"unknown period {period!r}; choose one of {', '.join(PERIODS)}"
        )
    now = naive_utc(now)
    if period == "Today":
        return datetime.combine(now.date(), time())
    return (
        now - timedelta(days=_LOOKBACK_DAYS[period])
        if period in _LOOKBACK_DAYS
        else None
    )


@dataclass(frozen=True)
class ReportFilter:
    """Filter by ``period`` and ``branch`` (a name or 'All branches'). None selects every option."""

    tables: TableProvider
    now: datetime
    period: str | None = None
    branch: str | None = None

    def __post_init__(self) -> None:
        if self.period is not None:
            get_period_start(self.period, self.now)

    @property
    def periods(self) -> list[str]:
        return list(PERIODS) if self.period is None else [self.period]

    @cached_property
    def branches(self) -> DataFrame:
        return self._of_branch("wh_branches").select(
            "branch_id", "branch_name", "region"
        )

    @cached_property
    def expenses(self) -> DataFrame:
        """The selected branches' expenses. They are booked daily or later, so periods are ignored."""
        return self._of_branch("wh_expenses")

    @cached_property
    def sales(self) -> DataFrame:
        """The selected sales. ``narrowest`` is the 1-based index of the first matching period."""
        return self._in_periods("wh_sales", col("customer_arrival_time"), time_literal)

    @cached_property
    def dated_expenses(self) -> DataFrame:
        """The selected expenses on or after each period's start date, with ``narrowest``."""
        expense_date = col("expense_date")
        return self._in_periods(
            "wh_expenses", expense_date, lambda start: lit(start.date())
        )

    def rows(self) -> DataFrame:
        """Return every ``period`` and ``branch_name`` pair to report on, with or without sales."""
        names = self.branches.select("branch_name")
        schema = schemas.schema(branch_name=schemas.STRING)
        total_row = create_local_dataframe(
            names.sparkSession, schema, [(ALL_BRANCHES,)]
        )
        labels = {None: names.unionByName(total_row), ALL_BRANCHES: total_row}.get(
            self.branch, names
        )
        return labels.select(explode(lit(self.periods)).alias("period"), "branch_name")

    def under_headings(self, branch_df: DataFrame) -> DataFrame:
        """Explode rows by reported ``branch_name``, keeping the original name as ``own_name``."""
        own_name = col("own_name")
        total_label = lit(ALL_BRANCHES)
        labels = {None: [own_name, total_label], ALL_BRANCHES: [total_label]}.get(
            self.branch, [own_name]
        )
        renamed = branch_df.withColumnRenamed("branch_name", "own_name")
        return renamed.withColumn("branch_name", explode(array(*labels)))

    def per_branch(self, **measures: Column) -> DataFrame:
        """Aggregate additive sales measures for each period and branch with sales."""
        return _sum_by_group(self._by_period(self.sales, (), measures), (), measures)

    def totals(
        self, sales: DataFrame, by: Sequence[str], **measures: Column
    ) -> DataFrame:
        """Sum additive measures of rows derived from ``self.sales``, per report row and ``by``."""
        return _sum_by_group(
            self.under_headings(self._by_period(sales, by, measures)), by, measures
        )

    def expense_totals(self, by: Sequence[str], **measures: Column) -> DataFrame:
        """Aggregate additive expense measures per reported ``branch_name`` and ``by``."""
        branch_totals = self.expenses.groupBy("branch_id", *by).agg(
            *alias_columns(**measures)
        )
        exploded = self.under_headings(branch_totals.join(self.branches, "branch_id"))
        return exploded.groupBy("branch_name", *by).agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    def spent_per_branch(self, **measures: Column) -> DataFrame:
        """Aggregate additive measures of ``dated_expenses`` per period and branch with expenses."""
        return _sum_by_group(
            self._by_period(self.dated_expenses, (), measures), (), measures
        )

    def _in_periods(
        self,
        table_name: str,
        event_time: Column,
        to_literal: Callable[[datetime], Column],
    ) -> DataFrame:
        *inner_starts, widest_start = (
            get_period_start(period, self.now) for period in self.periods
        )
        facts = self._of_branch(table_name)
        if widest_start:
            facts = facts.filter(event_time >= to_literal(widest_start))
        before_start_flags = (
            (event_time < to_literal(start)).cast("int") for start in inner_starts
        )
        return facts.withColumn("narrowest", sum(before_start_flags, lit(1)))

    def _by_period(
        self, sales: DataFrame, by: Sequence[str], measures: dict[str, Column]
    ) -> DataFrame:
        matching_periods = F.slice(
            lit(self.periods), col("narrowest"), len(self.periods)
        )
        return (
            sales.groupBy("branch_id", "narrowest", *by)
            .agg(*alias_columns(**measures))
            .join(self.branches, "branch_id")
            .withColumn("period", explode(matching_periods))
        )

    @cached_property
    def _branch_id(self) -> str:
        branch_row = (
            self.tables["wh_branches"].filter(col("branch_name") == self.branch).first()
        )
        if branch_row is None:
            raise ValueError(f"unknown branch {self.branch!r}")
        return branch_row.branch_id

    def _of_branch(self, table_name: str) -> DataFrame:
        """Filter a table to the selected branch by ID, which allows Parquet predicate pushdown."""
        if self.branch in (None, ALL_BRANCHES):
            return self.tables[table_name]
        return self.tables[table_name].filter(col("branch_id") == self._branch_id)


def _sum_by_group(
    partial_totals: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    grouped = partial_totals.groupBy("period", "branch_name", *by)
    return grouped.agg(*(F.sum(name).alias(name) for name in measures))
