"""Incremental weekly revenue from the feed, where a re-sent transaction replaces its old values.

State holds each transaction's posting: its first week, and its latest status and total. Each
micro-batch adds the changed postings to the weekly totals and retracts their previous versions.
For a transaction seen only once before, the previous version is also in state. Only the few
re-sent transactions have their latest version upserted into a table, for the next retraction.

Micro-batches are identified by timestamp, so the clock must advance between them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    current_timestamp,
    floor,
    inline,
    lit,
    log,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.columns import holds
from tillhouse.functions.sales import is_completed, known_total
from tillhouse.functions.times import parse_time, week_start
from tillhouse.operators.combine import union_all
from tillhouse.operators.records import select_sales
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Draft, TableStore
from tillhouse.streaming.sink import LARGE_STATE_SETTINGS, publish_stream

WEEKLY_REVENUE = "weekly_feed_revenue"
RESENT = "resent_transactions"
# Feed columns read by the stream.
FIELDS = (
    "feed_seq",
    "record_type",
    "transaction_id",
    "transaction_status",
    "customer_arrival_time",
    "order_subtotal",
    "discount_applied",
    "total_amount",
)

_POSTING_FIELDS = ("week_start", "completed", "total")
_METRIC_COLUMNS = ("transactions", "n_completed", "revenue")


def start_weekly_revenue(
    store: TableStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains weekly transaction counts, completed counts and revenue."""
    postings_df = _build_transaction_postings(feed)

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        changed_df = materialize(batch_df, "transactions", reader=store.spark)
        resent_df = _filter_resent(changed_df)
        result = draft.merge(
            RESENT, resent_df.select("transaction_id"), lambda _: resent_df
        )
        dfs = (
            draft[WEEKLY_REVENUE].select("week_start", inline("by_magnitude")),
            _to_weekly_deltas(changed_df, "posting", 1),
            _to_weekly_deltas(
                _with_previous_posting(changed_df, result.before), "earlier", -1
            ),
        )
        draft.replace(WEEKLY_REVENUE, _aggregate_by_week(union_all(dfs)))

    tables = {
        WEEKLY_REVENUE: _aggregate_by_week(
            _to_weekly_deltas(postings_df, "posting", 1)
        ).schema,
        RESENT: _filter_resent(postings_df).schema,
    }
    return publish_stream(
        postings_df,
        store,
        WEEKLY_REVENUE,
        tables,
        merge_batch,
        every,
        "update",
        LARGE_STATE_SETTINGS,
    )


def _build_transaction_postings(feed: DataFrame) -> DataFrame:
    """Build one posting per transaction, using ``feed_seq`` order rather than arrival order."""
    sales_df = select_sales(feed).select(
        "transaction_id",
        "feed_seq",
        current_timestamp().alias("micro_batch"),
        week_start(parse_time("customer_arrival_time")).alias("week_start"),
        holds(is_completed()).alias("completed"),
        known_total().alias("total"),
    )
    posting = struct(
        min_by("week_start", "feed_seq").alias("week_start"),
        max_by("completed", "feed_seq").alias("completed"),
        max_by("total", "feed_seq").alias("total"),
    )
    first_posting = struct(
        *(min_by(col, "micro_batch").alias(col) for col in _POSTING_FIELDS)
    )
    return (
        sales_df.dropna()
        .groupBy("transaction_id")
        .agg(
            posting.alias("posting"),
            first_posting.alias("first"),
            count("*").alias("n_sent"),
            (F.min("micro_batch") < F.max("micro_batch")).alias("was_posted"),
        )
    )


def _filter_resent(changed_df: DataFrame) -> DataFrame:
    return changed_df.filter(F.col("n_sent") > 1).select(
        "transaction_id", "n_sent", "posting"
    )


def _with_previous_posting(changed_df: DataFrame, resent_df: DataFrame) -> DataFrame:
    """Return the previous posting, as ``earlier``, of each changed transaction already counted."""
    posted_df = changed_df.filter(F.col("was_posted"))
    first_postings_df = posted_df.selectExpr(
        "transaction_id", "1L AS n_sent", "first AS posting"
    )
    versions_df = resent_df.unionByName(first_postings_df)
    return versions_df.groupBy("transaction_id").agg(
        max_by("posting", "n_sent").alias("earlier")
    )


def _to_weekly_deltas(postings_df: DataFrame, posting_col: str, sign: int) -> DataFrame:
    """Convert postings to weekly metric deltas. ``sign`` is 1 to add or -1 to retract."""
    revenue = when(F.col("completed"), F.col("total")).otherwise(0.0)
    return postings_df.select(f"{posting_col}.*").select(
        "week_start",
        _magnitude_bucket(revenue).alias("magnitude"),
        lit(sign).alias("transactions"),
        (F.col("completed").cast("int") * sign).alias("n_completed"),
        (revenue * sign).alias("revenue"),
    )


def _magnitude_bucket(amount: Column) -> Column:
    """Return the base-1000 order of magnitude of ``amount``, or null for zero."""
    return floor(log(1000.0, F.abs(amount)))


def _aggregate_by_week(df: DataFrame) -> DataFrame:
    """Sum the metrics per week, keeping ``by_magnitude`` subtotals for the next micro-batch.

    Retracting a huge incorrect total from a single sum would leave permanent floating-point error.
    Bucketing by magnitude discards that error once the bucket's last transaction is retracted.
    """
    sums = [F.sum(col).alias(col) for col in _METRIC_COLUMNS]
    return (
        df.groupBy("week_start", "magnitude")
        .agg(*sums)
        .filter(F.col("transactions") > 0)
        .groupBy("week_start")
        .agg(
            *sums,
            collect_list(struct("magnitude", *_METRIC_COLUMNS)).alias("by_magnitude"),
        )
    )
