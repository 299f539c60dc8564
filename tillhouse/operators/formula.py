"""Validate the formula total = subtotal x (1 - discount) and derive missing values from it.

Every function expects raw sales. After imputation the formula would hold by construction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from tillhouse.functions.columns import null_to_empty
from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.sales import CENT, formula_total, is_discounted

MONEY_FIELDS = ("order_subtotal", "discount_applied", "total_amount")
MAX_MISMATCH_EXAMPLES = 10


def matches_total(predicted: Column, tolerance: float = CENT) -> Column:
    """Check that the total is within ``tolerance`` of ``predicted``; null if either is null."""
    return F.abs(predicted - col("total_amount")) <= tolerance


def complete_sales(sales: DataFrame) -> DataFrame:
    """Return sales with a subtotal, discount and total. A discount of 0 counts as present."""
    return sales.dropna(subset=list(MONEY_FIELDS))


def validate_formula(sales: DataFrame, tolerance: float = CENT) -> DataFrame:
    """Return one row with the counts of complete sales and formula matches, and the match rate."""
    counts = complete_sales(sales).agg(
        count("*").alias("n_checked"),
        count_if(matches_total(formula_total(), tolerance)).alias("n_match"),
    )
    return counts.withColumn(
        "match_rate", coalesce(safe_divide("n_match", "n_checked"), lit(0.0))
    )


def formula_mismatches(
    sales: DataFrame, position_col: str, tolerance: float = CENT
) -> DataFrame:
    """Report the position and money fields of each sale that violates the formula."""
    mismatches = mismatching_sales(sales, col(position_col), tolerance)
    return mismatches.select(
        position_col, "transaction_id", *MONEY_FIELDS, "predicted_total", "is_example"
    )


def mismatching_sales(
    sales: DataFrame, position: Column, tolerance: float = CENT
) -> DataFrame:
    """Return sales that violate the formula, flagging the first few by ``position`` as examples."""
    mismatches = sales.filter(~matches_total(formula_total(), tolerance))
    examples = (
        mismatches.select(position.alias("at"))
        .orderBy("at")
        .limit(MAX_MISMATCH_EXAMPLES)
    )
    is_example = position <= examples.agg(F.max("at")).scalar()
    return mismatches.withColumns(
        {"predicted_total": formula_total(), "is_example": is_example}
    )


def discount_interpretations(sales: DataFrame) -> DataFrame:
    """Check each complete discounted sale's total with the discount as a rate and as an amount."""
    total_as_subtraction = col("order_subtotal") - col("discount_applied")
    return complete_sales(sales.filter(is_discounted())).withColumns(
        {
            "total_as_rate": formula_total(),
            "total_as_subtraction": total_as_subtraction,
            "fits_rate": matches_total(formula_total()),
            "fits_subtraction": matches_total(total_as_subtraction),
        }
    )


def discount_negative_control(sales: DataFrame) -> DataFrame:
    """Count discounted sales per branch that match each discount interpretation, or neither.

    Treating the discount as an amount serves as the negative control.
    """
    return (
        discount_interpretations(sales)
        .groupBy(null_to_empty("branch_id"))
        .agg(
            count("*").alias("n_discounted"),
            count_if("fits_rate").alias("n_fit_rate"),
            count_if("fits_subtraction").alias("n_fit_subtraction"),
            count_if(~col("fits_rate") & ~col("fits_subtraction")).alias(
                "n_fit_neither"
            ),
        )
    )


def recover_money_field(sales: DataFrame) -> DataFrame:
    """Return sales missing exactly one money field, with ``missing_field`` and ``recovered_value``.

    The value is null when it cannot be derived: with a discount of 1, or a subtotal of 0.
    """
    subtotal, discount, total = map(col, MONEY_FIELDS)
    n_missing = sum(col(name).isNull().cast("int") for name in MONEY_FIELDS)
    missing_field = coalesce(*(when(col(name).isNull(), name) for name in MONEY_FIELDS))
    recovered_value = (
        when(total.isNull(), formula_total())
        .when(subtotal.isNull(), try_divide(total, 1 - discount))
        .otherwise(1 - try_divide(total, subtotal))
    )
    return sales.filter(n_missing == 1).withColumns(
        {"missing_field": missing_field, "recovered_value": recovered_value}
    )
