"""Streaming sink that writes to a table store with exactly-once semantics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.session import default_settings
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.store import Draft, TableStore

# Per-transaction state outgrows the heap. RocksDB keeps it on the executors' disks, and
# changelog checkpointing writes only each micro-batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_checkpoint_path(store: TableStore, name: str) -> str:
    """Return a stream's checkpoint path, inside its target store so the two stay together."""
    return f"{store.root}/streams/{name}"


def publish_stream(
    stream: DataFrame,
    store: TableStore,
    name: str,
    tables: Mapping[str, StructType],
    process_batch: Callable[[Draft, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to a draft of ``tables`` and publishes it.

    The batch ID is committed with the changes, so a batch replayed after a crash is skipped.
    ``process_batch`` must consume the entire micro-batch, and should do so only once.
    ``every`` is the trigger interval, such as '5 minutes'; if omitted, the query processes all
    available data and stops. ``settings`` apply to this query unless already set on the session.
    """
    draft = store.draft()
    if any(table not in draft for table in tables):
        draft.ensure(tables).publish()

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        last_batch_id = draft.progress.get(name, -1)
        if last_batch_id > batch_id:
            raise RuntimeError(
                f"the checkpoint {get_checkpoint_path(store, name)} is behind its tables"
            )
        if last_batch_id == batch_id:
            # A replayed batch must still be evaluated so that Spark commits the query's state.
            batch_df.write.format("noop").mode("append").save()
            return
        draft.progress[name] = batch_id
        with scratch_scope(store.spark):
            process_batch(draft, batch_df)
        draft.publish()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with default_settings(stream.sparkSession, settings or {}):
        return (
            stream.writeStream.foreachBatch(publish_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", get_checkpoint_path(store, name))
            .trigger(**trigger)
            .start()
        )
