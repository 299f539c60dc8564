"""Input helpers that read sales from a data folder and create scratch copies for jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import epoch_micros
from tillhouse.operators.records import select_sales
from tillhouse.plans.warehouse import import_warehouse
from tillhouse.schemas import WAREHOUSE_TABLES
from tillhouse.sources.replay import split_into_ranges, restore_batch_files
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import DataFolder

# Number of input batches per stream replay. The query is stopped and restarted between batches.
NUM_REPLAY_BATCHES = 3


def read_feed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uncleaned sales from ``raw_records``."""
    return select_sales(DataFolder(spark, data_dir)["raw_records"])


def create_landing_folder(data: DataFolder) -> str:
    """Restore all archived batch files into a new landing folder and return its path."""
    landing_dir = new_scratch_path(data.spark, "landing")
    restore_batch_files(data["batch_files"], landing_dir)
    return landing_dir


def create_empty_store(data: DataFolder) -> TableStore:
    return TableStore(data.spark, new_scratch_path(data.spark, "store"))


def copy_warehouse(data: DataFolder, *table_names: str) -> TableStore:
    """Copy the given warehouse tables (all five by default) into a new store."""
    store = create_empty_store(data)
    import_warehouse(store, data, table_names or WAREHOUSE_TABLES)
    return store


def replay_files(
    data: DataFolder, start_query: Callable[[str], StreamingQuery]
) -> None:
    """Replay the archived files in batches, running the stream to completion after each."""
    landing_dir = new_scratch_path(data.spark, "landing")
    for batch_df in split_into_ranges(
        data["batch_files"], epoch_micros("last_modified"), NUM_REPLAY_BATCHES
    ):
        restore_batch_files(batch_df, landing_dir)
        start_query(landing_dir).awaitTermination()


def replay_table(
    df: DataFrame,
    order_col: Column,
    columns: Sequence[str],
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay ``columns`` in batches ordered by ``order_col``, running the stream after each."""
    spark = df.sparkSession
    source_dir = new_scratch_path(spark, "inbox")
    for batch_df in split_into_ranges(df, order_col, NUM_REPLAY_BATCHES):
        projected_df = batch_df.select(*columns)
        projected_df.write.mode("append").parquet(source_dir)
        start_query(
            spark.readStream.schema(projected_df.schema).parquet(source_dir)
        ).awaitTermination()
