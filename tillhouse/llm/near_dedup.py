"""Near-duplicate detection with MinHash LSH, verified against the full shingle sets.

1. Collapse documents with identical shingle sets into one node, so duplicates add no extra work.
2. Bucket nodes by signature band. Buckets with the same leader (minimum node id) form a candidate
   group, so a node is shuffled once per group rather than once per band.
3. Process each candidate group in tiles of bounded size. A tile compares signatures, verifies
   matches on the full sets, and emits only edges that merge two components, never all pairs.
4. Randomly tile each oversized group twice, which connects a dense cluster of near-duplicates in
   linear time. Then compare the nodes outside the group's largest component with all its other
   nodes, block by block, so no connection is missed.
5. Compute connected components from the edges with the large-star/small-star algorithm.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.functions.columns import alias_columns
from tillhouse.llm import arrays
from tillhouse.llm.components import connected_components
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.rows import (
    prefix_input_columns,
    row_key,
    stored,
    restore_input_columns,
    text_or_empty,
)
from tillhouse.operators.combine import broadcast_if_small, skew_safe_join

TILE_SHINGLES = 500_000
# Fixed overhead added to each node's shingle count, so the tile size also bounds the node count.
_NODE_WEIGHT = 400


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``group_size`` and ``kept`` per row.

    ``component_id`` is the smallest id in the row's connected component, and the row with that id
    is kept. Texts that are null or have no words never match. Null ids sort last. Rows that share
    an id are connected only if their texts are, and identical rows get the same result.
    ``tile_shingles`` bounds memory use per task and does not affect the output.
    """
    labeled = _label_duplicates(documents, minhash, tile_shingles)
    return labeled.select("doc_id", "n_shingles", "component_id", "group_size", "kept")


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return the full rows kept by ``find_near_duplicates``, deduplicated by id and text."""
    dropped_keys = (
        _label_duplicates(documents, minhash, tile_shingles)
        .filter("not kept")
        .select("key")
    )
    dropped_keys = broadcast_if_small(stored(dropped_keys, "near-copies"))
    retained = prefix_input_columns(documents, key=row_key()).join(
        dropped_keys, "key", "left_anti"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return restore_input_columns(
        retained.withColumn("number", row_number).filter("number = 1")
    )


def _label_duplicates(
    documents: DataFrame, minhash: MinHash, tile_shingles: int
) -> DataFrame:
    texts = documents.select(
        "doc_id", row_key().alias("key"), text_or_empty().alias("text")
    )
    sketches = texts.select(
        "doc_id", "key", _sketch(col("text"), minhash).alias("sketch")
    )
    sketches = stored(sketches.select("doc_id", "key", "sketch.*"), "sketches")
    nodes = _distinct_sets(sketches)
    nodes = _with_components(
        nodes, _find_components(nodes, texts, minhash, tile_shingles)
    )

    clusters = nodes.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("n_rows").alias("group_size")
    )
    clusters = stored(clusters.filter("group_size > 1"), "groups")
    members = nodes.select("component", "set_digest", "n_rows")
    members = stored(
        skew_safe_join(members, clusters, "component", "group_size", "inner"),
        "grouped-sets",
    )
    joined = skew_safe_join(sketches.drop("signature"), members, "set_digest", "n_rows")
    return joined.withColumns(
        {
            "component_id": coalesce("keeper.doc_id", "doc_id"),
            "group_size": coalesce("group_size", lit(1)),
            "kept": coalesce("keeper.key", "key") == col("key"),
        }
    )


def _sketch(text: Column, minhash: MinHash) -> Column:
    @arrow_udf("n_shingles long, set_digest binary, signature binary")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            minhash.sketches(texts[rows])
            for texts in batches
            for rows in arrays.slice_by_bytes(texts)
        )

    return sketch.asNondeterministic()(text)


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per non-empty shingle set, with its ``first`` row and ``n_rows``."""
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    shingle_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest", "n_shingles", "signature")
        .agg(F.min(sort_key).alias("first"), count("*").alias("n_rows"))
    )
    weight = col("n_shingles") + _NODE_WEIGHT
    columns = alias_columns(node=monotonically_increasing_id(), weight=weight)
    return stored(shingle_sets.select("*", *columns), "distinct-sets")


def _find_components(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, tile_shingles: int
) -> DataFrame:
    members = _assign_bucket_leaders(nodes, minhash)
    contents = _fetch_node_contents(
        nodes.join(broadcast_if_small(members), "node", "left_semi"), texts
    )
    group_sizes = members.groupBy("leader").agg(
        F.sum("weight").alias("total"), count("*").alias("n")
    )
    large_groups = stored(
        group_sizes.filter(col("total") > tile_shingles), "large-neighbourhoods"
    )

    n_tiles = coalesce(ceil(2 * col("total") / tile_shingles), lit(1))
    tile_ids = array_distinct(array(_block_id(n_tiles, 0), _block_id(n_tiles, 1)))
    tiles = skew_safe_join(members, large_groups, "leader", "n").select(
        "leader",
        explode(tile_ids).alias("tile"),
        "node",
        col("node").alias("component"),
    )
    components = connected_components(_find_verified_edges(tiles, contents, minhash))
    if large_groups.isEmpty():
        return components

    candidates = skew_safe_join(members, large_groups, "leader", "n", "inner").select(
        "leader", "node", "weight"
    )
    candidates = stored(_with_components(candidates, components), "crowds")
    new_edges = stored(
        _find_verified_edges(
            _build_comparison_tiles(candidates, tile_shingles), contents, minhash
        ),
        "more-links",
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _assign_bucket_leaders(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Pair each ``node`` with the ``leader`` (minimum node id) of every LSH bucket it shares."""
    band_rows = minhash.band_rows
    band_hashes = [
        xxhash64(
            lit(band), substring("signature", 2 * band_rows * band + 1, 2 * band_rows)
        )
        for band in range(minhash.n_hashes // band_rows)
    ]
    banded = nodes.select(
        "node", "weight", explode(array(*band_hashes)).alias("bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    members = skew_safe_join(
        banded, stored(buckets.filter("n > 1"), "buckets"), "bucket", "n", "inner"
    )
    return stored(
        members.select("leader", "node", "weight").distinct(), "neighbourhoods"
    )


def _fetch_node_contents(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``signature`` and a representative ``text`` for each node."""
    candidates = stored(nodes.select("first.key", "node", "signature"), "candidates")
    node_texts = texts.join(
        broadcast_if_small(candidates.select("key")), "key", "left_semi"
    )
    node_texts = node_texts.select("key", "text").dropDuplicates(["key"])
    return stored(
        node_texts.join(broadcast_if_small(candidates), "key").drop("key"),
        "candidate-texts",
    )


def _build_comparison_tiles(candidates: DataFrame, tile_shingles: int) -> DataFrame:
    """Build tiles pairing each node outside a group's largest component with all other members."""
    component_sizes = candidates.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight"), count("*").alias("n")
    )
    largest = F.max(struct("weight", "component"))
    plans = component_sizes.groupBy("leader").agg(
        *alias_columns(
            main=largest["component"],
            n=F.sum("n"),
            main_blocks=ceil(2 * largest["weight"] / tile_shingles),
            outer_blocks=ceil(
                2 * (F.sum("weight") - largest["weight"]) / tile_shingles
            ),
        )
    )
    plans = stored(plans.filter("outer_blocks > 0"), "tile-plans")
    is_outer = col("component") != col("main")
    n_outer = col("outer_blocks")
    block = when(is_outer, _block_id(n_outer)).otherwise(
        n_outer + _block_id(col("main_blocks"))
    )
    n_partners = n_outer + when(is_outer, col("main_blocks")).otherwise(0)
    assignments = skew_safe_join(candidates, plans, "leader", "n", "inner").withColumn(
        "block", block
    )
    assignments = assignments.withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )
    # Self-pairs are unnecessary: a tile also compares the nodes within each of its two blocks.
    tile = struct(least("block", "partner"), greatest("block", "partner")).alias("tile")
    return assignments.filter("block != partner").select(
        "leader", tile, "node", "component"
    )


def _find_verified_edges(
    tiles: DataFrame, contents: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges between components. Each tile emits fewer edges than it has nodes."""
    min_agreement = minhash.least_agreement

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        signatures = tile["signature"].combine_chunks()
        texts = tile["text"].combine_chunks()
        new_labels = minhash.join_groups(old_labels, signatures, texts, min_agreement)
        return pa.table(
            {
                "a": old_labels[old_labels != new_labels],
                "b": new_labels[old_labels != new_labels],
            }
        )

    tile_contents = tiles.join(contents, "node")
    return tile_contents.groupBy("leader", "tile").applyInArrow(
        find_tile_edges, "a long, b long"
    )


def _block_id(n_blocks: Column, salt: int = 0) -> Column:
    return pmod(xxhash64("leader", "node", lit(salt)), n_blocks)


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))
