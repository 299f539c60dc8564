"""Mixing corpus sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.rows import (
    WORD_PATTERN,
    with_row_index,
    prefix_input_columns,
    stored,
    restore_input_columns,
)
from tillhouse.operators.combine import skew_safe_join


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up weights by source name, falling back to ``default``. None matches a null source."""
    cases = [
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    ]
    return coalesce(*cases, lit(default))


def cyclic_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    return array(*map(lit, weights))[(col("source_rank") % len(weights)).cast("int")]


def mix_sources(
    documents: DataFrame,
    weight: Column,
    total_words: float | None = None,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus to the target weights, emitting each row unchanged zero or more times.

    See ``repetition_rates`` and ``allocate_copies`` for details on the arguments and edge-case
    handling.
    """
    rates = repetition_rates(documents, weight, total_words, max_rate)
    return restore_input_columns(
        explode_copies(_with_copy_counts(documents, rates, seed))
    )


def repetition_rates(
    documents: DataFrame,
    weight: Column,
    total_words: float | None = None,
    max_rate: float = 3.0,
) -> DataFrame:
    """Compute ``n_documents``, ``source_size``, ``weight``, ``target`` and ``rate`` per ``source``.

    Sizes are in words. The ``total_words`` budget, which defaults to the corpus size, is allocated
    in proportion to ``weight``, an expression over ``source`` and ``source_rank``. Each target is
    capped at ``max_rate`` times the source's size, and the excess is redistributed to any sources
    still below their cap. Null is treated as a regular source. A source with no words or without a
    positive weight gets a target of 0.
    """
    sizes = documents.groupBy("source").agg(
        count("*").alias("n_documents"),
        F.sum(_n_words(col("text"))).alias("source_size"),
    )
    sizes = with_row_index(
        stored(sizes, "source-sizes"), "source_rank", asc_nulls_last("source")
    )
    sources = stored(
        sizes.withColumn("weight", greatest(weight, lit(0.0))), "source-weights"
    )
    cap = max_rate * col("source_size")
    target = least(
        _solve_words_per_weight(sources, cap, total_words) * col("weight"), cap
    )
    rate = least(coalesce(try_divide(target, "source_size"), lit(0.0)), lit(max_rate))
    return sources.withColumns({"target": target, "rate": rate})


def allocate_copies(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add each row's ``size`` in words, ``source_size``, its source's ``target`` and ``copies``.

    Each row gets ``floor(rate)`` copies, plus one more with probability equal to the fractional
    part of the rate. Sampling uses a hash of the seed, ID and text, so it is consistent across
    reruns, task retries and duplicate rows. Null text has size 0. Rows whose source is missing from
    ``rates`` get zero copies.
    """
    return restore_input_columns(
        _with_copy_counts(documents, rates, seed),
        "size",
        "source_size",
        "target",
        "copies",
    )


def explode_copies(df: DataFrame, keep_skipped: bool = False) -> DataFrame:
    """Repeat each row ``copies`` times. ``keep_skipped`` keeps zero-copy rows with null ``copy``."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return df.withColumn(
        "copy", (explode_outer if keep_skipped else explode)(copy_indices)
    )


def _with_copy_counts(documents: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    keyed_rates = rates.withColumn("source", struct("source"))
    df = skew_safe_join(
        prefix_input_columns(documents, source=struct("source")),
        keyed_rates,
        "source",
        "n_documents",
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "input_doc_id", "input_text"), 11)
        / 2.0**53
    )
    rate = coalesce("rate", lit(0.0))
    copies = floor(rate) + (uniform < rate - floor(rate)).cast("long")
    return df.withColumns({"size": _n_words(col("input_text")), "copies": copies})


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, total_words: float | None
) -> float:
    """Find words per unit weight by water-filling until uncapped sources absorb the remainder."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap < words_per_weight * col("weight")
        n_capped, capped_words, uncapped_weight, corpus_words = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            F.sum("source_size"),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return words_per_weight
        budget = corpus_words if total_words is None else total_words
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _n_words(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")
