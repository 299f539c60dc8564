"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all of a group's values in one task. This module builds a log-scale
histogram instead, which shuffles very little data. Cumulative counts locate the bin containing the
target rank, and a second pass counts individual values in that bin only. Oversized bins are first
subdivided into fine bins. The limited precision of a double means that no task sorts more than a
few million counts, regardless of row count or distribution.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    floor,
    inline,
    isnan,
    least,
    lit,
    log,
    signum,
    struct,
    when,
)

from tillhouse.operators.combine import broadcast_if_small
from tillhouse.sources.scratch import materialize

# A bin with more rows than this is subdivided before its values are sorted.
MAX_CELL_ROWS = 5_000_000

# Bins per unit of the natural logarithm. Powers of two ensure that fine bins nest in coarse bins.
_STEPS = {"coarse": 2.0**6, "fine": 2.0**29}
# Larger than the magnitude of any double's logarithm.
_LOG_RANGE = 750.0


def exact_quantiles(
    df: DataFrame,
    value_column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with at least one value, and one column per named quantile.

    The quantile ``p`` of ``n`` sorted values is interpolated linearly at position ``p * (n - 1)``.
    Null and NaN values are ignored; a null key in ``by`` forms its own group.
    """
    value = col(value_column).cast("double")
    values_df = df.filter(value.isNotNull() & ~isnan(value)).select(
        (struct(*by) if by else lit(True)).alias("group"), value.alias("value")
    )
    quantiles_df = _quantiles_by_histogram(values_df, probabilities)
    return quantiles_df.select(
        *(col("group")[name].alias(name) for name in by), *probabilities
    )


def _quantiles_by_histogram(
    values_df: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    values_df = _with_bins(values_df)
    histogram_df = _with_target_ranks(
        _cumulative_counts(values_df, ["group"], "coarse"), probabilities
    )
    level = "coarse"
    target_bins_df = materialize(_find_rank_buckets(histogram_df, "coarse"), "cells")

    def refine_bins(
        bins_df: DataFrame, parent_level: str, child_level: str
    ) -> DataFrame:
        bin_values_df = values_df.join(
            broadcast_if_small(bins_df.drop("n")), ["group", parent_level]
        )
        counts_df = _cumulative_counts(
            bin_values_df, ["group", parent_level, "wanted", "rank"], child_level
        )
        return _find_rank_buckets(counts_df, child_level)

    if not target_bins_df.filter(col("n") > MAX_CELL_ROWS).isEmpty():
        level = "fine"
        target_bins_df = materialize(
            refine_bins(target_bins_df, "coarse", "fine"), "cells"
        )
    return (
        refine_bins(target_bins_df, level, "value")
        .groupBy("group")
        .agg(*map(_interpolate, probabilities))
    )


def _with_bins(values_df: DataFrame) -> DataFrame:
    """Add the coarse and fine bin indices of each value. Indices increase with the value."""
    magnitude = least(log(F.abs("value")), lit(_LOG_RANGE)) + _LOG_RANGE
    signed_log = signum("value") * magnitude
    return values_df.withColumns(
        {level: floor(signed_log * steps) for level, steps in _STEPS.items()}
    )


def _cumulative_counts(
    values_df: DataFrame, parent: Sequence[str], level: str
) -> DataFrame:
    """Count rows in each bin (``n``) and in all preceding bins of the same parent (``before``)."""
    bins_df = values_df.groupBy(*parent, level).agg(count("*").alias("n"))
    cumulative_window = Window.partitionBy(*parent).orderBy(level)
    return bins_df.withColumn("before", F.sum("n").over(cumulative_window) - col("n"))


def _with_target_ranks(
    bins_df: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Explode each bin by target rank: the floor and ceiling of each quantile's position."""
    ranks = []
    for name, probability in probabilities.items():
        position = (col("total") - 1) * float(probability)
        target = struct(lit(name).alias("name"), (position % 1).alias("weight")).alias(
            "wanted"
        )
        ranks += [
            struct(target, round_fn(position).alias("rank"))
            for round_fn in (floor, ceil)
        ]
    totals_df = bins_df.withColumn(
        "total", F.sum("n").over(Window.partitionBy("group"))
    )
    return totals_df.select("*", inline(array_distinct(array(*ranks))))


def _find_rank_buckets(bins_df: DataFrame, level: str) -> DataFrame:
    """Return the bin containing each target rank, with the rank relative to the bin's start."""
    relative_rank = col("rank") - col("before")
    target_bins_df = bins_df.filter((relative_rank >= 0) & (relative_rank < col("n")))
    return target_bins_df.select(
        "group", level, "n", "wanted", relative_rank.alias("rank")
    )


def _interpolate(name: str) -> Column:
    is_target = col("wanted.name") == name
    lower = F.min(when(is_target, col("value")))
    upper = F.max(when(is_target, col("value")))
    weight = F.max(when(is_target, col("wanted.weight")))
    interpolated = lower * (1 - weight) + upper * weight
    return when(lower == upper, lower).otherwise(interpolated).alias(name)
