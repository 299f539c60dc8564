"""Data profiling for columns, business keys and branches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    NumericType,
    StructField,
)

from tillhouse.functions.columns import alias_columns
from tillhouse.functions.numbers import rounded_ratio, sum_or_zero
from tillhouse.operators.records import is_expense, is_sale, select_sales_and_expenses

RATE_DIGITS = 4
MAX_DUPLICATE_EXAMPLES = 5
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

# Branches reported to have poor data quality.
FLAGGED_BRANCHES = ("BR-06", "BR-07", "BR-15", "BR-16", "BR-17")
# Branch data quality metrics, mapped to the column that each one measures.
NULL_RATES = {
    "total_amount_null_rate": "total_amount",
    "branch_name_null_rate": "branch_name",
    "membership_null_rate": "membership_id",
}


def field_profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Profile each column per group: data type, nulls, exact distinct count and numeric range.

    Value counts are computed in one pass. Partial aggregation reduces a skewed value, such as null,
    to one row per task before the shuffle, and unique ids distribute evenly across partitions.
    """
    numeric_types = (NumericType, BooleanType)

    def build_stack_args(index: int, field: StructField) -> str:
        text = "NULL" if isinstance(field.dataType, DoubleType) else f"`{field.name}`"
        number = (
            f"`{field.name}`" if isinstance(field.dataType, numeric_types) else "NULL"
        )
        return f"{index}, CAST({text} AS STRING), CAST({number} AS DOUBLE)"

    stack_args = ", ".join(
        build_stack_args(index, field) for index, field in enumerate(df.schema)
    )
    unpivoted_df = df.selectExpr(
        *by, f"stack({len(df.columns)}, {stack_args}) AS (field, text, number)"
    )
    is_null = col("text").isNull() & col("number").isNull()
    stats_df = (
        unpivoted_df.groupBy(*by, "field", "text", "number")
        .count()
        .groupBy(*by, "field")
        .agg(
            F.sum("count").alias("n_rows"),
            sum_or_zero("count", is_null).alias("null_count"),
            count_if(~is_null).alias("n_distinct"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )
    names, types = map(list, zip(*df.dtypes))
    return stats_df.select(
        *by,
        lit(names)[col("field")].alias("column_name"),
        lit(types)[col("field")].alias("data_type"),
        "null_count",
        rounded_ratio("null_count", "n_rows", RATE_DIGITS).alias("null_rate"),
        "n_distinct",
        "min_value",
        "max_value",
    )


def column_completeness(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count total rows (``n_rows``) and non-null values (``n_filled``) per group and column."""
    return _aggregate_per_column(df, by, n_filled=lambda column: f"count({column})")


def approximate_field_profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact null counts and approximate distinct counts, shuffling only HLL sketches."""

    def build_approx_distinct_sql(column: str) -> str:
        # Hash first so the sketch accepts doubles and counts empty strings, which it would skip.
        hash_sql = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {SKETCH_BITS}))"

    return _aggregate_per_column(
        df,
        by,
        null_count=lambda column: f"count(*) - count({column})",
        approx_distinct=build_approx_distinct_sql,
    )


def _aggregate_per_column(
    df: DataFrame, by: Sequence[str], **metrics: Callable[[str], str]
) -> DataFrame:
    """Compute SQL aggregates for all columns in one pass, then unpivot to one row per column."""
    metric_arrays = [
        expr(
            f"array({', '.join(build_sql(f'`{column}`') for column in df.columns)}) AS {name}"
        )
        for name, build_sql in metrics.items()
    ]
    wide_df = df.groupBy(*by).agg(count("*").alias("n_rows"), *metric_arrays)
    zipped = arrays_zip(lit(df.columns).alias("column_name"), *metrics)
    return wide_df.select(*by, "n_rows", inline(zipped)).select(
        *by, "column_name", "n_rows", *metrics
    )


def duplicate_summary(df: DataFrame, id_column: str) -> DataFrame:
    """Summarize duplicates of a business key in one row, with the most frequent ids as examples."""
    counts_df = df.groupBy(col(id_column).alias("id")).count()
    counts_df = counts_df.withColumn(
        "repeats", when(col("id").isNotNull(), col("count") - 1)
    )
    top_duplicates_df = (
        counts_df.filter(col("repeats") > 0)
        .select(struct(-col("repeats"), "id").alias("example"))
        .orderBy("example")
        .limit(MAX_DUPLICATE_EXAMPLES)
    )
    examples_df = top_duplicates_df.agg(sort_array(collect_list("example"))["id"])
    summary_df = counts_df.agg(
        sum_or_zero("count").alias("total_rows"),
        count("id").alias("distinct_ids"),
        count_if(col("repeats") > 0).alias("duplicate_id_count"),
        sum_or_zero("repeats").alias("duplicate_row_count"),
    )
    return summary_df.select(
        lit(id_column).alias("id_column"),
        "*",
        examples_df.scalar().alias("example_ids"),
    )


def duplicate_check(df: DataFrame, id_column: str) -> DataFrame:
    """Return ``duplicate_summary`` with a ``present`` flag for whether the id column exists."""
    has_id_column = id_column in df.columns
    with_id_df = (
        df if has_id_column else df.withColumn(id_column, lit(None).cast("string"))
    )
    return duplicate_summary(with_id_df, id_column).withColumn(
        "present", lit(has_id_column)
    )


def branch_quality(
    records: DataFrame, flagged_branch_ids: Sequence[str] = FLAGGED_BRANCHES
) -> DataFrame:
    """Compute per-branch null rates for the total amount, branch name and membership id of sales.

    Branches without sales are excluded. ``records`` contains both sales and expenses, and must be
    raw data for the rates to reflect each branch's data quality.
    """

    def compute_null_rate(column: str) -> Column:
        null_count = count_if(is_sale() & col(column).isNull())
        return rounded_ratio(null_count, count_if(is_sale()), RATE_DIGITS)

    return (
        select_sales_and_expenses(records)
        .filter(col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(
            count_if(is_sale()).alias("n_sales_records"),
            *(
                compute_null_rate(column).alias(metric)
                for metric, column in NULL_RATES.items()
            ),
            col("branch_id").isin(list(flagged_branch_ids)).alias("is_flagged_branch"),
            count_if(is_expense()).alias("n_expense_records"),
        )
        .filter(col("n_sales_records") > 0)
    )


def compare_flagged_branches(quality_df: DataFrame) -> DataFrame:
    """Compare the unweighted mean null rates of flagged and unflagged branches."""
    branch_group = when(col("is_flagged_branch"), "flagged_branches").otherwise(
        "other_branches"
    )
    decimal_type = DecimalType(RATE_DIGITS + 1, RATE_DIGITS)
    mean_rates = {
        metric: rounded_ratio(
            F.sum(col(metric).cast(decimal_type)), count("*"), RATE_DIGITS
        )
        for metric in NULL_RATES
    }
    return quality_df.groupBy(branch_group.alias("branch_group")).agg(
        count("*").alias("n_branches"), *alias_columns(**mean_rates)
    )
