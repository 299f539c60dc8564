"""Streaming deduplication of the transactions and expenses in the feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lower,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.records import is_expense, is_sale, nan_to_null
from tillhouse.sources.store import Draft, TableStore
from tillhouse.streaming.sink import LARGE_STATE_SETTINGS, publish_stream

FIRST_DELIVERIES = "first_deliveries"
SET_ASIDE = "set_aside"


def business_key() -> Column:
    """Return the key that identifies a record across redeliveries, or null if it has none."""
    return when(is_sale(), col("transaction_id")).when(is_expense(), lower("record_id"))


def start_dedup(
    store: TableStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the first record per key to one table, and quarantine rows without a key in another.

    Duplicates can arrive arbitrarily late, so there is no watermark and state retains every key,
    but no record payloads. The cost of a micro-batch does not grow with history.
    """
    keyed_df = nan_to_null(feed).withColumn("business_key", business_key())

    def append_batch(draft: Draft, batch_df: DataFrame) -> None:
        is_first = bool_or("is_ticket").over(Window.partitionBy("feed_seq"))
        records_df = batch_df.withColumn("_first", is_first).filter(isnull("is_ticket"))
        df = records_df.filter(col("_first") | isnull("business_key")).select(
            keyed_df.columns
        )
        draft.route(
            df, when(isnull("business_key"), SET_ASIDE).otherwise(FIRST_DELIVERIES)
        )

    # A query has one sink, so union the is_ticket markers with the records and match them there.
    stream = keyed_df.unionByName(
        _select_first_seq_per_key(keyed_df), allowMissingColumns=True
    )
    tables = {FIRST_DELIVERIES: keyed_df.schema, SET_ASIDE: keyed_df.schema}
    return publish_stream(
        stream,
        store,
        "dedup",
        tables,
        append_batch,
        every,
        "update",
        LARGE_STATE_SETTINGS,
    )


def _select_first_seq_per_key(keyed_df: DataFrame) -> DataFrame:
    """Emit a marker row with each key's lowest ``feed_seq`` in the key's first micro-batch.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch and send all rows of
    a hot key to one task. Partial aggregation shuffles only one row per key and task.
    Micro-batches are identified by timestamp, so the clock must advance between them.
    """
    return (
        keyed_df.filter(isnotnull("business_key"))
        .withColumn("micro_batch", current_timestamp())
        .groupBy("record_type", "business_key")
        .agg(
            F.min("feed_seq").alias("feed_seq"),
            (F.min("micro_batch") == F.max("micro_batch")).alias("is_ticket"),
        )
        .filter(col("is_ticket"))
    )
