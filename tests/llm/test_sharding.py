import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length, lit

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted, make_documents_df, table
from tillhouse.llm.sharding import shard_documents, write_shards


def size(row) -> int:
    return len((row.text or "").encode()) + 1


def collect_shards(sharded_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


@pytest.fixture(scope="module")
def documents(spark):
    """Build a skewed corpus: a third of the rows share one text; all other texts appear twice."""
    rng = random.Random(0)
    texts = [f"{n} " + "é" * rng.randrange(40) for n in range(1000)] * 2 + [
        "copy " * 9
    ] * 1000
    rows = [
        (n, text, rng.choice(["a", "a", "b", None])) for n, text in enumerate(texts)
    ]
    return table(spark, rows, "source string")


def test_shards_meet_target_size_and_only_oversized_groups_are_split(documents):
    total_bytes = sum(map(size, documents.collect()))
    shards = collect_shards(
        shard_documents(documents, ["source", length("text")], total_bytes // 7 + 1)
    )
    assert set(shards) == set(range(7))
    for rows in shards.values():
        assert sum(map(size, rows)) == pytest.approx(total_bytes / 7, abs=2 * 2 * 85)
    shard_counts = Counter(
        text for rows in shards.values() for text in {row.text for row in rows}
    )
    assert [text for text, n in shard_counts.items() if n > 1] == ["copy " * 9]


def test_splits_cells_at_median_of_widest_dimension(spark):
    rows = [(n, f"{n:03d}", n % 20, float(n // 20)) for n in range(400)]
    grid_df = table(spark, rows, "x int, y double")
    shards = collect_shards(shard_documents(grid_df, ["x", "y"], n_shards=4))
    assert all(
        row.shard == 2 * (row.x >= 10) + (row.y >= 10)
        for n in shards
        for row in shards[n]
    )


def test_shards_do_not_depend_on_partitioning_and_are_written_in_order(
    spark, documents, tmp_path
):
    sharded_df = shard_documents(documents, ["source"], n_shards=2)
    resharded_df = shard_documents(documents.repartition(3), ["source"], n_shards=2)
    write_shards(resharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written_df, *sharded_df.columns) == collect_sorted(
        sharded_df, *sharded_df.columns
    )
    [shard_file] = (tmp_path / "shards" / "shard=1").glob("*.parquet")
    slots = [row.slot for row in spark.read.parquet(str(shard_file)).collect()]
    assert slots == list(range(len(slots)))


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [(n, text, float(n)) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "x" * 10**6, math.nan),
        (1, "twin", None),
        (1, "twin", None),
        (2, "", math.inf),
    ]
    documents_df = table(spark, rows, "size double").withColumns(
        {"shard": lit("replaced")}
    )
    sharded_df = shard_documents(documents_df, ["size", "shard"], n_shards=4)
    assert sharded_df.columns == ["doc_id", "text", "size", "shard", "slot"]
    shards = collect_shards(sharded_df)
    assert set(shards) <= set(range(4)) and sum(map(len, shards.values())) == len(rows)


def test_handles_empty_input(spark):
    assert (
        shard_documents(make_documents_df(spark, []), ["doc_id"], n_shards=16).collect()
        == []
    )
