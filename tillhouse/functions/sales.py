"""Business rules for sales, shared by the cleaning, reporting and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.times import seconds_between

# Tolerance for comparing amounts, since POS terminals round to the cent.
CENT = 0.01
# The maximum value that fits in the warehouse's monetary columns.
MAX_AMOUNT = 99_999_999.99

ALGEBRAIC = "algebraic"
REGRESSION = "regression"
BRANCH_MEDIAN = "branch_median_fallback"
ESTIMATION_METHODS = (REGRESSION, BRANCH_MEDIAN)


def is_completed() -> Column:
    return col("transaction_status") == "COMPLETED"


def is_failed() -> Column:
    return col("transaction_status") == "FAILED"


def is_discounted() -> Column:
    return col("discount_applied") > 0


def is_estimated() -> Column:
    """Return true where the total was statistically imputed rather than recorded or calculated."""
    return col("imputation_method").isin(*ESTIMATION_METHODS)


def formula_total() -> Column:
    """Compute the expected total. The discount is a fraction of the subtotal, not an amount."""
    return col("order_subtotal") * (1 - col("discount_applied"))


def known_total() -> Column:
    """Return the recorded total, falling back to the one computed from subtotal and discount."""
    return coalesce("total_amount", formula_total())


def exact_total() -> Column:
    """Return a cleaned sale's total, or null if it is an estimate."""
    return when(is_estimated(), None).otherwise(col("total_amount"))


def revenue() -> Column:
    """Sum the totals of completed sales. Failed sales also have totals but are excluded."""
    return sum_or_zero("total_amount", is_completed())


def dwell_seconds() -> Column:
    """Return seconds from arrival to departure. Clock errors can make this zero or negative."""
    return seconds_between("customer_arrival_time", "customer_departure_time")


def visit_seconds() -> Column:
    """Return the visit duration in seconds, or null unless departure is after arrival."""
    has_positive_duration = col("customer_departure_time") > col(
        "customer_arrival_time"
    )
    return when(has_positive_duration, dwell_seconds())
