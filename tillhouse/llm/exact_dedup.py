"""Skew-aware exact deduplication that handles heavily duplicated texts separately.

Misra-Gries summaries identify heavy-hitter digests. These are verified with an exact count and
broadcast with the ID of the row to keep, so their duplicates are resolved without a shuffle. Every
other digest accounts for less than ``1 / counters`` of the rows and goes through a regular shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    equal_null,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    unhex,
)

from tillhouse.llm.rows import (
    prefix_input_columns,
    stored,
    restore_input_columns,
    text_or_empty,
)

MISRA_GRIES_COUNTERS = 2**16


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text_or_empty(), 256))


def find_exact_duplicates(
    documents: DataFrame, counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` per row.

    Exactly one row is kept per distinct text: the one with the largest ID. Null text is treated as
    empty, null IDs rank lowest, and ties are broken arbitrarily. ``counters`` limits the size of
    the summaries and the broadcast without affecting the result.
    """
    digests = _materialize_digests(documents)
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    window = Window.partitionBy("digest")
    infrequent_digests = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": F.max(_dedup_priority()).over(window),
            "group_size": count("*").over(window),
        }
    )
    return (
        digests.join(heavy_hitters, "digest")
        .unionByName(infrequent_digests)
        .select(
            "doc_id",
            col("winner.doc_id").alias("keep_id"),
            "group_size",
            (col("winner.place") == col("place")).alias("kept"),
            "digest",
        )
    )


def drop_exact_duplicates(
    documents: DataFrame, counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Keep one full row per distinct text, using the same rules as ``find_exact_duplicates``."""
    heavy_hitters = find_heavy_hitters(_materialize_digests(documents), counters)
    heavy_hitters = heavy_hitters.select(col("digest").alias("heavy"), "winner")
    is_dup = (col("digest") == col("heavy")) & ~equal_null(
        "input_doc_id", "winner.doc_id"
    )
    df = prefix_input_columns(documents, digest=text_digest()).join(
        broadcast(heavy_hitters), is_dup, "left_anti"
    )
    window = Window.partitionBy("digest").orderBy(desc_nulls_last("input_doc_id"))
    return restore_input_columns(
        df.withColumn("rank", row_number().over(window)).filter("rank = 1")
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``digest``, ``winner`` and ``group_size`` for each duplicated text that accounts for
    more than ``1 / (counters + 1)`` of the rows. The result has at most ``counters`` rows.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from misra_gries(
            (batch["digest"] for batch in batches), counters
        ).to_batches()

    summaries = digests.select("digest").mapInArrow(
        summarise_partition, "digest binary, at_least long"
    )
    # Summing the partition summaries and keeping the largest counters yields a global summary.
    merged = summaries.groupBy("digest").agg(F.sum("at_least").alias("at_least"))
    candidates = (
        merged.orderBy(desc("at_least"), "digest").limit(counters).select("digest")
    )
    exact_counts = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max(_dedup_priority()).alias("winner"), count("*").alias("group_size"))
    )
    threshold = max(digests.count() // (counters + 1), 1)
    return stored(exact_counts.filter(col("group_size") > threshold), "heavy-digests")


def misra_gries(batches: Iterator[pa.Array], counters: int) -> pa.Table:
    """Build a Misra-Gries summary of up to ``counters`` digests with lower bounds on their counts.

    For ``n`` input digests, each count is underestimated by at most ``n / (counters + 1)``, so any
    digest that occurs more often than that is guaranteed to be included.
    """
    summary = pa.schema({"digest": pa.binary(), "at_least": pa.int64()}).empty_table()
    for batch in batches:
        batch_counts = pa.table(
            [batch, np.ones(len(batch), np.int64)], schema=summary.schema
        )
        sums = pa.concat_tables([summary, batch_counts]).group_by(
            "digest", use_threads=False
        )
        sums = sums.aggregate([("at_least", "sum")])
        counts = sums["at_least_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([sums["digest"], counts], schema=summary.schema)
        summary = summary.filter(pc.greater(summary["at_least"], 0))
    return summary


def _materialize_digests(documents: DataFrame) -> DataFrame:
    row_id = monotonically_increasing_id().alias("place")
    return stored(
        documents.select("doc_id", text_digest().alias("digest"), row_id), "digests"
    )


def _dedup_priority() -> Column:
    return struct("doc_id", "place")
