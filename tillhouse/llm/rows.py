"""Column expressions and DataFrame helpers shared by the corpus operators."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    lpad,
    monotonically_increasing_id,
    spark_partition_id,
    unhex,
    xxhash64,
)

from tillhouse.functions.columns import alias_columns
from tillhouse.session import default_settings
from tillhouse.sources.scratch import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_INPUT_PREFIX = "input_"
_STEP_SETTINGS = {
    # Free disk space: a step's shuffle files are not needed once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def step_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context that enables shuffle file cleanup after writes and small Arrow batches."""
    return default_settings(spark, _STEP_SETTINGS)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage, clean up its shuffle files and read it back."""
    with step_settings(df.sparkSession):
        return materialize(df, label)


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def row_key() -> Column:
    """Return a non-null 16-byte key that identifies a row by its id and text."""
    key_parts = coalesce(col("doc_id").cast("long"), lit(0)), xxhash64("doc_id", "text")
    return unhex(concat(*(lpad(F.hex(part), 16, "0") for part in key_parts)))


def prefix_input_columns(documents: DataFrame, **columns: Column) -> DataFrame:
    """Add working columns and rename the input columns to ``input_NAME`` to avoid collisions."""
    combined = documents.select("*", *alias_columns(**columns))
    return combined.toDF(
        *(_INPUT_PREFIX + name for name in documents.columns), *columns
    )


def restore_input_columns(df: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Undo ``prefix_input_columns`` and append result columns, replacing same-named inputs."""
    replaced = {_INPUT_PREFIX + name.lower() for name in (*names, *columns)}
    input_columns = [
        col(f"`{name.replace('`', '``')}`").alias(name.removeprefix(_INPUT_PREFIX))
        for name in df.columns
        if name.startswith(_INPUT_PREFIX) and name.lower() not in replaced
    ]
    return df.select(*input_columns, *names, *alias_columns(**columns))


def with_row_index(df: DataFrame, name: str, *order_by: Column) -> DataFrame:
    """Add a 0-based row index in the given order, using prefix sums of range partition sizes."""
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = stored(
        prefix_input_columns(
            partitioned, part=spark_partition_id(), place=monotonically_increasing_id()
        ),
        name,
    )
    partition_stats = partitioned.groupBy("part").agg(
        count("*").alias("n"), F.min("place").alias("first")
    )
    n_preceding = F.sum("n").over(Window.orderBy("part")) - col("n")
    offsets = partition_stats.select(
        "part", (n_preceding - col("first")).alias("shift")
    )
    # Safe to broadcast: there is only one row per partition.
    joined = partitioned.join(broadcast(offsets), "part")
    return restore_input_columns(joined, **{name: col("place") + col("shift")})
