"""Queries that validate the sale total formula and impute missing totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.sales import BRANCH_MEDIAN
from tillhouse.operators import estimators, formula, imputation, medians
from tillhouse.operators.records import nan_to_null
from tillhouse.queries.inputs import read_feed_sales
from tillhouse.reports.feed import compute_sales_totals_by_status
from tillhouse.sources.tables import DataFolder


def _read_algebraically_imputed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return imputation.impute_algebraic(read_feed_sales(spark, data_dir))


def formula_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales with all money fields present where total = subtotal x (1 - discount)."""
    return formula.validate_formula(read_feed_sales(spark, data_dir))


def formula_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose recorded total is inconsistent with their subtotal and discount."""
    return formula.formula_mismatches(read_feed_sales(spark, data_dir), "feed_seq")


def discount_formula_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discounted sales per branch that match a rate or a fixed-amount discount."""
    return formula.discount_negative_control(read_feed_sales(spark, data_dir))


def discounted_sale_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each discounted sale's total with the rate and fixed-amount interpretations."""
    return formula.discount_interpretations(read_feed_sales(spark, data_dir)).select(
        "feed_seq",
        "transaction_id",
        *formula.MONEY_FIELDS,
        "total_as_rate",
        "total_as_subtraction"
    )


def money_field_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the missing value for sales with exactly one null money field."""
    recovered = formula.recover_money_field(read_feed_sales(spark, data_dir))
    return recovered.select("feed_seq", "missing_field", "recovered_value")


def algebraic_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale's total, imputing nulls from subtotal and discount where possible."""
    return _read_algebraically_imputed_sales(spark, data_dir).select(
        "feed_seq",
        "transaction_id",
        "total_amount",
        "total_amount_imputed",
        "imputation_method",
    )


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute totals still null after algebraic imputation with the branch or network median."""
    sales = _read_algebraically_imputed_sales(spark, data_dir)
    missing_totals = sales.filter(col("total_amount").isNull())
    return medians.with_reference_median(
        missing_totals, medians.branch_medians(sales)
    ).select(
        "feed_seq",
        "branch_id",
        col("reference_median").alias("total_amount"),
        "median_source",
        lit(BRANCH_MEDIAN).alias("imputation_method"),
    )


def regression_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute totals that cannot be derived, using a random forest trained on the known totals."""
    sales = _read_algebraically_imputed_sales(spark, data_dir)
    estimated = imputation.estimate_missing(sales, estimators.fit_estimator(sales))
    return estimators.with_item_count(estimated).select(
        "feed_seq", *estimators.FEATURES, "total_amount", "imputation_method"
    )


def regression_holdout_error(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Compare random forest and branch median errors, holding out one fold out of ``folds``."""
    is_holdout = col("feed_seq") % folds == 0
    return estimators.holdout_error(
        _read_algebraically_imputed_sales(spark, data_dir), is_holdout
    )


def imputed_sanity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each imputed staged total with its reference median and implausibility flag."""
    sales = nan_to_null(DataFolder(spark, data_dir)["staged_sales"])
    imputed = sales.filter(imputation.is_imputed())
    return imputation.flag_implausible(
        imputed, imputation.recorded_medians(sales)
    ).select(
        "line_seq",
        "order_subtotal",
        "total_amount",
        "reference_median",
        "imputation_flagged_implausible",
    )


def implausible_imputations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed sales whose total is implausible after algebraic or median imputation."""
    sales = _read_algebraically_imputed_sales(spark, data_dir)
    checked = imputation.complete_and_check(sales, estimators.MedianEstimator.fit)
    return checked.filter("imputation_flagged_implausible").select(
        "feed_seq", "branch_id", "order_subtotal", "total_amount", "imputation_method"
    )


def branch_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate branch and network medians of the known totals."""
    return medians.approximate_branch_medians(
        _read_algebraically_imputed_sales(spark, data_dir)
    )


def all_status_amount_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's sales total across all statuses and its completed-sale revenue."""
    return compute_sales_totals_by_status(read_feed_sales(spark, data_dir))
