"""Join and union helpers."""

from collections.abc import Iterable
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, octet_length, struct

from tillhouse.sources.sizes import is_tiny

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 * 2**20
# A key is hot if at least HOT_KEY_USES rows share it. Only the top MAX_HOT_KEYS are broadcast.
HOT_KEY_USES = 100
MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` can be broadcast, checking file size, then row and byte counts."""
    if is_tiny(df):
        return True
    row_bytes = octet_length(struct("*").cast("string"))
    n_rows, n_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup table is small enough.

    Broadcasting avoids shuffling the large side of the join, regardless of key skew. A larger
    table uses a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(lookup) if fits_broadcast(lookup) else lookup


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    uses: str,
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` of any size, avoiding partition skew from hot keys.

    ``lookup`` has one row per key, and the column named by ``uses`` holds that key's row count in
    ``df``. If ``lookup`` is too large to broadcast, its hottest keys use a broadcast join and rows
    with a null key bypass the join. Only the remaining rows are shuffled.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key, how)
    hot_keys = (
        lookup.filter(col(uses) >= HOT_KEY_USES)
        .orderBy(desc(uses), key)
        .limit(MAX_HOT_KEYS)
    )
    non_null = df.filter(col(key).isNotNull())
    unskewed = non_null.join(broadcast(hot_keys.select(key)), key, "left_anti")
    joined = non_null.join(broadcast(hot_keys), key).unionByName(
        unskewed.join(lookup, key, how)
    )
    if how == "inner":
        return joined
    return joined.unionByName(df.filter(col(key).isNull()), allowMissingColumns=True)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name."""
    return reduce(DataFrame.unionByName, tables)


def combine_summaries(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    structs = {
        f"_{i}": other.select(struct("*")).scalar() for i, other in enumerate(others)
    }
    return first.withColumns(structs).select(
        *first.columns, *(f"{name}.*" for name in structs)
    )


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify these rows in a union."""
    return df.select(*(lit(label).alias(name) for name, label in labels.items()), "*")
