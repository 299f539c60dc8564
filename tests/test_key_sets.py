"""Tests for merges that avoid shuffling rows with unaffected keys."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nullif

from tests.building import rows
from tests.scaling import as_if_large
from tillhouse.operators import key_sets
from tillhouse.operators.key_sets import KeySet
from tillhouse.sources.store import MAX_SMALL_FILES


@pytest.mark.parametrize("key_type", ["long", "int"])
def test_key_set_splits_rows_exactly_with_saturated_filter(
    spark, any_size, monkeypatch, key_type
):
    monkeypatch.setattr(key_sets, "MAX_WORDS", 4)
    stored_df = spark.range(600).select(nullif(col("id") % 300, lit(0)).alias("id"))
    key_set = KeySet.of(
        stored_df.filter("id IS NULL OR id <= 100").select(col("id").cast(key_type))
    )
    assert rows(key_set.matching(stored_df)) == sorted(2 * [*range(1, 101)])
    assert rows(key_set.others(stored_df)) == [
        None,
        None,
        *sorted(2 * [*range(101, 300)]),
    ]


def test_prefilter_drops_most_unmatched_rows_before_shuffle(spark, capsys):
    with as_if_large(spark):
        candidates_df = KeySet.of(spark.range(5_000)).candidates(spark.range(105_000))
        candidates_df.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        assert candidates_df.filter("id < 5000").count() == 5_000
        assert candidates_df.filter("id >= 5000").count() < 5_000


def test_compaction_skips_table_written_by_current_draft(spark, store):
    draft = store.draft()
    draft.replace("t", spark.range(100, numPartitions=MAX_SMALL_FILES + 4))
    written_files = draft.files("t")
    assert draft.publish().files("t") == written_files
    [compacted_file] = store.draft().publish().files("t")
    column = pq.read_metadata(f"{store.root}/{compacted_file}").row_group(0).column(0)
    assert (column.num_values, column.compression) == (100, "ZSTD")
