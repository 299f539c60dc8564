import random
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    BRANCHES,
    as_stored,
    make_expense,
    feed,
    lists,
    rows,
    sale,
    table,
    uuid,
)
from tillhouse.operators.spelling import Menu
from tillhouse.sources import landing
from tillhouse.sources.store import Draft
from tillhouse.streaming import dedup, figures, weekly


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to a source directory and returns a stream over it."""

    def append_batch(batch_df):
        batch_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        return spark.readStream.schema(batch_df.schema).parquet(str(tmp_path / "inbox"))

    return append_batch


def crash(*_):
    raise RuntimeError("made-up crash")


def collect_weekly_revenue(store):
    return rows(store.snapshot()[weekly.WEEKLY_REVENUE].drop("by_magnitude"))


@pytest.mark.parametrize("moment", ["before publishing", "after publishing"])
def test_micro_batch_is_applied_exactly_once_after_crash(
    spark, store, deliver, monkeypatch, moment
):
    branches = table(
        spark, "wh_branches", [(*BRANCHES[0], "Metro"), (*BRANCHES[1], None)]
    )

    def run_stream(target_store, *sales):
        stream = deliver(table(spark, "wh_sales", map(as_stored, sales)))
        figures.start_daily_revenue(target_store, stream, branches).awaitTermination()

    run_stream(store, sale(1), sale(2, branch_id="BR-02"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        original_publish = Draft.publish
        patch.setattr(Draft, "publish", lambda draft: crash(original_publish(draft)))
        run_stream(
            replace(store, on_write=crash) if moment == "before publishing" else store,
            sale(3),
        )
    run_stream(store, sale(4), sale(5, customer_arrival_time="2026-01-01T00:00:00Z"))
    assert rows(store.snapshot()[figures.DAILY_REVENUE]) == [
        (date(2026, 1, 1), "Metro", 1, 100),
        (date(2026, 6, 17), "Metro", 3, 300),
    ]


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(
    spark, store, deliver
):
    draft = store.draft()
    draft.progress["dedup"] = 3
    draft.publish()
    with pytest.raises(StreamingQueryException, match="checkpoint .* is behind"):
        dedup.start_dedup(store, deliver(feed(spark, sale()))).awaitTermination()


def test_dedup_persists_keys_across_restarts_and_is_append_only(spark, store, deliver):
    def run_stream(*records):
        dedup.start_dedup(store, deliver(feed(spark, *records))).awaitTermination()
        return store.snapshot()

    first_snapshot = run_stream(
        sale(2, transaction_id="T1"),
        sale(1),
        make_expense(3),
        sale(4, transaction_id=None),
    )
    last_snapshot = run_stream(
        sale(5, transaction_id="T1"),
        make_expense(6, record_id=uuid(3).upper()),
        sale(7, transaction_id=uuid(3)),
        sale(8, record_type="TEST"),
    )
    assert rows(last_snapshot[dedup.FIRST_DELIVERIES], "feed_seq") == [1, 3, 7]
    assert rows(last_snapshot[dedup.SET_ASIDE], "feed_seq") == [4, 8]
    assert set(first_snapshot.files(dedup.FIRST_DELIVERIES)) < set(
        last_snapshot.files(dedup.FIRST_DELIVERIES)
    )


def test_correction_updates_amount_in_week_of_earliest_record(spark, store, deliver):
    def run_stream(*records):
        weekly.start_weekly_revenue(
            store, deliver(feed(spark, *records))
        ).awaitTermination()
        return collect_weekly_revenue(store)

    june_week = date(2026, 6, 15)
    may_arrival = {"customer_arrival_time": "2026-05-05T10:00:00Z"}
    assert run_stream(sale(1, total_amount=1e30), sale(2)) == [(june_week, 2, 2, 1e30)]
    assert run_stream(
        sale(3, transaction_id="T1", total_amount=0.5, **may_arrival)
    ) == [(june_week, 2, 2, 100.5)]
    assert run_stream(sale(4, transaction_id="T2", transaction_status=None)) == [
        (june_week, 2, 1, 0.5)
    ]
    out_of_order_sale = sale(0, transaction_id="T1", **may_arrival)
    assert run_stream(out_of_order_sale) == [
        (date(2026, 5, 4), 1, 1, 0.5),
        (june_week, 1, 0, 0.0),
    ]


def test_streams_match_batch_results_despite_out_of_order_input_and_crashes(
    spark, store, deliver
):
    rng = random.Random(7)
    week_starts = [date(2026, 6, day) for day in (1, 8, 15)]
    records = [
        sale(
            i,
            transaction_id=f"T{rng.choice((0, rng.randrange(90), rng.randrange(90)))}",
            customer_arrival_time=f"{rng.choice(week_starts)}T10:00:00Z",
            transaction_status=rng.choice(("COMPLETED", "COMPLETED", None)),
            total_amount=rng.choice((0.0, -3.5, 20.25, 7000.0, 2.0**30)),
        )
        for i in range(240)
    ]
    state_by_id = {}
    for row in records:
        week, _ = state_by_id.get(
            row["transaction_id"], (row["customer_arrival_time"][:10], None)
        )
        state_by_id[row["transaction_id"]] = week, row
    expected = []
    for week_start in week_starts:
        latest_records = [
            row for week, row in state_by_id.values() if week == str(week_start)
        ]
        completed_amounts = [
            row["total_amount"] for row in latest_records if row["transaction_status"]
        ]
        expected.append(
            (
                week_start,
                len(latest_records),
                len(completed_amounts),
                sum(completed_amounts),
            )
        )

    rng.shuffle(records)
    for batch_index, start in enumerate(range(0, len(records), 60)):
        stream = deliver(feed(spark, *records[start : start + 60]))
        for start_query in (weekly.start_weekly_revenue, dedup.start_dedup):
            if batch_index == 2:
                with pytest.raises(StreamingQueryException, match="made-up"):
                    start_query(
                        replace(store, on_write=crash), stream
                    ).awaitTermination()
            start_query(store, stream).awaitTermination()
    assert collect_weekly_revenue(store) == expected
    assert rows(store.snapshot()[dedup.FIRST_DELIVERIES], "business_key") == sorted(
        state_by_id
    )


def test_running_stream_updates_table_as_data_arrives(spark, store, deliver):
    stream = deliver(feed(spark, sale(1, order_items="ifzz")))
    query = figures.start_branch_quality(
        store, stream, Menu(("fizz",)), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert store.snapshot()[figures.BRANCH_QUALITY].first()[2:] == (1, 0, 0, 1)
        deliver(feed(spark, sale(2, total_amount=None, branch_name=None)))
        query.processAllAvailable()
        assert store.snapshot()[figures.BRANCH_QUALITY].first()[2:] == (2, 1, 1, 1)
    finally:
        query.stop()
