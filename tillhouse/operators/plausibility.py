"""Plausibility checks for sales that are complete but have outlying or inconsistent values."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    percentile_approx,
    pmod,
    sequence,
    when,
)

from tillhouse.functions.columns import holds
from tillhouse.functions.sales import dwell_seconds, is_completed
from tillhouse.functions.text import is_blank
from tillhouse.functions.times import parse_time
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.sources.scratch import materialize

# Large orders are normal, so the Tukey fence uses twice the usual 1.5 x IQR.
FENCE_IQR_MULTIPLIER = 3
# Approximate quartiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
# The (channel, source) pairs that contradict each other. A phone order may have either source.
CONTRADICTIONS = (("IN_STORE", "ONLINE"), ("ONLINE", "PHYSICAL"))
# Number of salt buckets for the join that builds the crosstab's full channel x source grid.
CROSSTAB_SALT_BUCKETS = 64

NON_POSITIVE = "non_positive"
IMPLAUSIBLY_LARGE = "implausibly_large"
_CUSTOMER_TIMES = ("customer_arrival_time", "customer_departure_time")


@dataclass(frozen=True)
class SubtotalFence:
    """Subtotal quartiles and maximum for outlier detection; all None if there are no subtotals."""

    q1: float | None = None
    q3: float | None = None
    greatest: float | None = None

    @classmethod
    def exact(cls, sales: DataFrame) -> "SubtotalFence":
        probabilities = {"q1": 0.25, "q3": 0.75, "greatest": 1.0}
        return cls(
            *exact_quantiles(sales, "order_subtotal", probabilities).first() or ()
        )

    @classmethod
    def approximate(cls, sales: DataFrame) -> "SubtotalFence":
        approx_quartiles = percentile_approx(
            "order_subtotal", [0.25, 0.75], SKETCH_ACCURACY
        )
        quartiles, max_subtotal = sales.agg(
            approx_quartiles, F.max("order_subtotal")
        ).first()
        return cls(*quartiles, max_subtotal) if quartiles else cls()

    def upper(self) -> Column:
        """Return the upper fence. If the IQR is zero, use the maximum so nothing exceeds it."""
        if self.q1 == self.q3:
            return lit(self.greatest).cast("double")
        return lit(self.q3 + FENCE_IQR_MULTIPLIER * (self.q3 - self.q1))

    def upper_in_cents(self) -> Column:
        """Round the upper fence half-even to the cent, after removing floating-point noise."""
        return bround(F.round(self.upper(), 8), 2)

    def reason(self) -> Column:
        """Return the anomaly reason for a sale's subtotal, or null if it is not anomalous."""
        subtotal = col("order_subtotal")
        return when(subtotal <= 0, NON_POSITIVE).when(
            subtotal > self.upper(), IMPLAUSIBLY_LARGE
        )


def subtotal_anomalies(sales: DataFrame, fence: SubtotalFence) -> DataFrame:
    """Return sales with a non-positive or outlier subtotal, with ``reason`` and ``upper_fence``."""
    flagged = sales.withColumns(
        {"reason": fence.reason(), "upper_fence": fence.upper_in_cents()}
    )
    return flagged.filter(col("reason").isNotNull())


def is_empty_completed_order() -> Column:
    """Return whether the sale is completed but has no order items."""
    return is_completed() & is_blank("order_items")


def is_departure_before_arrival() -> Column:
    """Return whether both raw customer times are parseable and departure precedes arrival."""
    arrival, departure = map(col, _CUSTOMER_TIMES)
    # Valid times sort lexicographically, so only the few candidate rows need to be parsed.
    return (departure < arrival) & (parse_time(departure) < parse_time(arrival))


def negative_dwell(sales: DataFrame) -> DataFrame:
    """Return sales where departure precedes arrival, with parsed times and ``dwell_seconds``."""
    return (
        sales.filter(is_departure_before_arrival())
        .withColumns({name: parse_time(name) for name in _CUSTOMER_TIMES})
        .withColumn("dwell_seconds", dwell_seconds().cast("long"))
    )


def plausibility_summary(sales: DataFrame, fence: SubtotalFence) -> DataFrame:
    """Return one row with the outlier fence and the number of sales that fail each check."""
    return sales.agg(
        count("order_subtotal").alias("n_subtotals"),
        count_if(fence.reason() == NON_POSITIVE).alias("n_non_positive"),
        lit(fence.q1).cast("double").alias("q1"),
        lit(fence.q3).cast("double").alias("q3"),
        fence.upper().alias("upper_fence"),
        count_if(fence.reason() == IMPLAUSIBLY_LARGE).alias("n_implausibly_large"),
        count_if(is_empty_completed_order()).alias("n_empty_completed"),
        count_if(is_departure_before_arrival()).alias("n_negative_dwell"),
    )


def channel_contradicts_source() -> Column:
    conflicting_sources = create_map(
        *(lit(value) for pair in CONTRADICTIONS for value in pair)
    )
    return holds(conflicting_sources[col("order_channel")] == col("order_source"))


def channel_source_crosstab(sales: DataFrame) -> DataFrame:
    """Count sales for every combination of observed channels and sources, filling gaps with 0."""
    group_cols = ["order_channel", "order_source"]
    counts = (
        sales.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(count("*").alias("n_sales"))
    )
    counts = materialize(counts, "crosstab")
    salt = pmod(F.hash("order_source"), lit(CROSSTAB_SALT_BUCKETS))
    all_salts = explode(sequence(lit(0), lit(CROSSTAB_SALT_BUCKETS - 1)))
    sources = counts.select("order_source").distinct().withColumn("lane", salt)
    channels = counts.select("order_channel").distinct().withColumn("lane", all_salts)
    grid = channels.join(sources, "lane")
    return grid.join(counts, group_cols, "left").select(
        *group_cols,
        coalesce("n_sales", lit(0)).alias("n_sales"),
        channel_contradicts_source().alias("disagrees"),
    )
