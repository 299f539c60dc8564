"""Partition a corpus into shards of similar byte size using a k-d tree over its metadata.

Each document is a point with one coordinate per dimension. Tree cells are split along their widest
dimension at the byte-weighted median until each leaf holds one shard, which co-locates documents
with similar metadata. Medians are exact: they are found by iterative histogram refinement for all
cells of a level at once, so no task collects a whole cell. Only built-in functions are used.
"""

import json
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tillhouse.functions.columns import ColumnOrName, as_column, alias_columns
from tillhouse.llm.rows import (
    prefix_input_columns,
    row_key,
    stored,
    restore_input_columns,
    text_or_empty,
)
from tillhouse.operators.combine import skew_safe_join

# A position along a dimension is a coordinate followed by tie-breaker bits.
_COORDINATE_BITS = 20
_TIE_BITS = 42
_BINS = 4096
# Slots are numbered in _MIN_BLOCKS blocks per shard, or more if blocks would exceed _BLOCK_ROWS.
_MIN_BLOCKS = 64
_BLOCK_ROWS = 100_000


class _MedianSearch(NamedTuple):
    """Search state for a cell: its median is in ``[low, high]``, ``wanted`` bytes past ``low``."""

    dimension: int
    low: int
    high: int
    wanted: float


class _CellSplit(NamedTuple):
    """A split that reassigns a cell's points with position >= ``at`` to cell ``upper``."""

    dimension: int
    at: int
    upper: int


def document_bytes() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus one separator byte."""
    return octet_length(text_or_empty()).cast("long") + 1


def shard_documents(
    documents: DataFrame,
    dimensions: Sequence[ColumnOrName],
    target_bytes: int = 2**30,
    n_shards: int | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a 0-based index in the shard in deterministic pseudorandom order.

    The shard count is derived from ``target_bytes`` unless ``n_shards`` is given. A cell with an
    odd number of shards is split proportionally. Numeric dimensions are ordered by value, with
    null and NaN first. Other dimensions are categorical, with null as its own category.

    Identical texts share a shard unless their total size exceeds a quarter of it. Texts are never
    split, so a very long one skews its shard, and a small corpus can leave shards empty.
    A null text counts as one byte. Duplicate rows get consecutive slots.
    """
    if not dimensions or target_bytes < 1 or (n_shards is not None and n_shards < 1):
        raise ValueError(
            "sharding needs a dimension, and room for at least one byte and shard"
        )
    values = struct(
        *(as_column(dim).alias(f"d{i}") for i, dim in enumerate(dimensions))
    )
    columns = alias_columns(
        key=row_key(), group=xxhash64(text_or_empty()), size=document_bytes()
    )
    df = stored(documents.select(*columns, values.alias("values")), "shard-rows")
    n_rows, n_bytes = df.agg(count("*"), coalesce(F.sum("size"), lit(1))).first()
    n_shards = n_shards or math.ceil(n_bytes / target_bytes)

    points = _build_points(df, n_bytes / n_shards / 4)
    # A cell's id is the index of its first shard.
    shard_counts = {0: n_shards}
    while shard_counts := {cell: n for cell, n in shard_counts.items() if n > 1}:
        splits = _find_median_splits(points, shard_counts, len(dimensions))
        split = _lookup_by_cell(splits, "dimension int, at long, upper int")
        cell = when(_position(split["dimension"]) >= split["at"], split["upper"])
        points = stored(
            points.withColumn("cell", coalesce(cell, "cell")), "shard-points"
        )
        lower_counts = {cell: split.upper - cell for cell, split in splits.items()}
        shard_counts = lower_counts | {
            cell + n: shard_counts[cell] - n for cell, n in lower_counts.items()
        }

    n_blocks = max(_MIN_BLOCKS, n_rows // (n_shards * _BLOCK_ROWS))
    assigned = prefix_input_columns(documents, key=row_key()).join(
        _first_slots(points, n_blocks), "key", "left"
    )
    duplicate_index = row_number().over(Window.partitionBy("key").orderBy("key")) - 1
    return restore_input_columns(
        assigned, shard=col("cell"), slot=col("first_slot") + duplicate_index
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``shard_documents`` as one Parquet file per shard, in slot order."""
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path)


def _build_points(df: DataFrame, max_group_bytes: float) -> DataFrame:
    """Map rows to root-cell points. A group shares one position unless over ``max_group_bytes``."""
    groups = df.groupBy("group").agg(
        F.min("values").alias("shared"),
        F.sum("size").alias("bytes"),
        count("*").alias("n"),
    )
    joined = skew_safe_join(
        df, stored(groups.filter("n > 1"), "shard-groups"), "group", "n"
    )
    joined = joined.withColumn("values", coalesce("shared", "values"))
    tie_breaker = when(col("bytes") > max_group_bytes, xxhash64("key")).otherwise(
        col("group")
    )
    columns = alias_columns(
        coordinates=_coordinates(df),
        tie=shiftrightunsigned(tie_breaker, 64 - _TIE_BITS),
        cell=lit(0),
    )
    return stored(joined.select("key", "size", *columns), "shard-points")


def _coordinates(df: DataFrame) -> Column:
    """Map dimensions to a common range by min-max scaling numbers and hashing categories."""
    coordinates = []
    for field in df.schema["values"].dataType:
        value = col("values")[field.name]
        if isinstance(field.dataType, NumericType):
            number = value.cast("double")
            finite = when(F.abs(number) < math.inf, number)
            low, high = df.agg(F.min(finite), F.max(finite)).first()
            scaled = (finite - low) / (high - low) if low != high else lit(0.0)
            coordinates.append(
                floor(coalesce(scaled, lit(0.0)) * (2**_COORDINATE_BITS - 1))
            )
        else:
            coordinates.append(
                shiftrightunsigned(xxhash64(value), 64 - _COORDINATE_BITS)
            )
    return array(*coordinates)


def _find_median_splits(
    points: DataFrame, shard_counts: Mapping[int, int], n_dimensions: int
) -> dict[int, _CellSplit]:
    """Find the weighted-median split for each non-empty cell in ``shard_counts``."""
    coordinates = [col("coordinates")[i] for i in range(n_dimensions)]
    extents = points.groupBy("cell").agg(
        F.sum("size"), array(*map(F.min, coordinates)), array(*map(F.max, coordinates))
    )
    searches, splits = {}, {}
    for cell, n_bytes, lows, highs in extents.collect():
        if n := shard_counts.get(cell):
            widths = [high - low for low, high in zip(lows, highs)]
            widest = widths.index(max(widths))
            low, high = lows[widest] << _TIE_BITS, (highs[widest] + 1 << _TIE_BITS) - 1
            searches[cell] = _MedianSearch(widest, low, high, n_bytes * (n // 2) / n)
    while searches:
        for cell, low, high, n_bytes, median_offset in _median_bins(
            points, searches
        ).collect():
            dimension = searches.pop(cell).dimension
            if low < high:
                searches[cell] = _MedianSearch(dimension, low, high, median_offset)
            else:
                # Assign the median point to the side that holds most of its bytes.
                threshold = low + (2 * median_offset >= n_bytes)
                splits[cell] = _CellSplit(
                    dimension, threshold, cell + shard_counts[cell] // 2
                )
    return splits


def _median_bins(points: DataFrame, searches: Mapping[int, _MedianSearch]) -> DataFrame:
    """Return each cell's median bin: min and max position, bytes, and the median's byte offset."""
    search = _lookup_by_cell(
        searches, "dimension int, low long, high long, wanted double"
    )
    points = points.withColumn("search", search).select("*", "search.*")
    points = points.withColumn("at", _position(col("dimension"))).filter(
        "at between low and high"
    )
    bin_index = expr(f"(at - low) div ((high - low) div {_BINS} + 1)").alias("bin")
    bins = points.groupBy("cell", "wanted", bin_index).agg(
        F.min("at").alias("low"),
        F.max("at").alias("high"),
        F.sum("size").alias("bytes"),
    )
    bin_offset = F.sum("bytes").over(Window.partitionBy("cell").orderBy("bin")) - col(
        "bytes"
    )
    bins = bins.select(
        "cell", "low", "high", "bytes", (col("wanted") - bin_offset).alias("wanted")
    )
    return bins.filter("wanted > 0 and wanted <= bytes")


def _first_slots(points: DataFrame, n_blocks: int) -> DataFrame:
    """Return each key's ``cell`` and ``first_slot``, computed with block-wise prefix sums."""
    keys = points.groupBy("cell", "key").agg(count("*").alias("n"))
    sort_key = xxhash64("cell", "key")
    keys = keys.withColumns({"order": sort_key, "block": pmod(sort_key, lit(n_blocks))})
    blocks = keys.groupBy("cell", "block").agg(F.sum("n").alias("n"))
    block_offset = F.sum("n").over(Window.partitionBy("cell").orderBy("block")) - col(
        "n"
    )
    keys = keys.join(
        blocks.select("cell", "block", block_offset.alias("base")), ["cell", "block"]
    )
    block_window = Window.partitionBy("cell", "block").orderBy("order", "key")
    first_slot = col("base") + F.sum("n").over(block_window) - col("n")
    return stored(keys.select("key", "cell", first_slot.alias("first_slot")), "slots")


def _position(dimension: Column) -> Column:
    return shiftleft(get("coordinates", dimension), _TIE_BITS) + col("tie")


def _lookup_by_cell(
    entries: Mapping[int, _MedianSearch | _CellSplit], schema: str
) -> Column:
    """Look up a point's cell in a literal array of at most one entry per shard; null if absent."""
    cells = range(max(entries, default=0) + 1)
    records = [entries[cell]._asdict() if cell in entries else None for cell in cells]
    return get(from_json(lit(json.dumps(records)), f"array<struct<{schema}>>"), "cell")
