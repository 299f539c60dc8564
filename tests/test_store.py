import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nullif, when, xxhash64

from tests.building import rows
from tillhouse.session import run_concurrently, default_settings
from tillhouse.sources.scratch import materialize, new_scratch_path, scratch_scope
from tillhouse.sources.sizes import is_tiny
from tillhouse.sources.store import MAX_SMALL_FILES, PublishConflict, TableStore


def make_range_df(spark, start, end):
    return spark.range(start, end, numPartitions=1).withColumn("note", lit("old"))


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_draft_changes_are_invisible_until_published(spark, store):
    draft = store.draft()
    draft.append("left", make_range_df(spark, 0, 2))
    draft.append("right", make_range_df(spark, 0, 3))
    assert "left" not in store.snapshot()
    draft.publish()
    assert (store.snapshot()["left"].count(), store.snapshot()["right"].count()) == (
        2,
        3,
    )
    with pytest.raises(KeyError, match="no table middle"):
        store.snapshot()["middle"]


def test_snapshot_is_isolated_from_later_changes(spark, store):
    draft = store.draft()
    draft.append("t", make_range_df(spark, 0, 2))
    old_snapshot = draft.publish()
    draft = store.draft()
    draft.replace("t", make_range_df(spark, 8, 9))
    assert (rows(draft.publish()["t"], "id"), rows(old_snapshot["t"], "id")) == (
        [8],
        [0, 1],
    )


def test_second_concurrent_draft_raises_publish_conflict(spark, store):
    first, second = store.draft(), store.draft()
    first.append("t", make_range_df(spark, 0, 1))
    second.append("t", make_range_df(spark, 5, 6))
    first.publish()
    with pytest.raises(PublishConflict):
        second.publish()
    assert rows(store.snapshot()["t"], "id") == [0]


def test_merge_rewrites_only_files_with_matching_keys(spark, store):
    draft = store.draft()
    draft.append("t", make_range_df(spark, 0, 2))
    draft.append("t", make_range_df(spark, 2, 4))
    unmatched_file, matched_file = draft.files("t")
    keys = spark.range(3, 4).union(spark.range(3, 4))
    rewrite = draft.merge(
        "t", keys, lambda matched_df: matched_df.withColumn("note", lit("new"))
    )
    assert unmatched_file in draft.files("t") and matched_file not in draft.files("t")
    assert (rows(rewrite.before), rows(rewrite.after)) == ([(3, "old")], [(3, "new")])
    assert rows(draft["t"]) == [(0, "old"), (1, "old"), (2, "old"), (3, "new")]


def test_compaction_rewrites_only_small_files(spark, store, monkeypatch):
    monkeypatch.setattr("tillhouse.sources.store.SMALL_FILE_BYTES", 20_000)
    draft = store.draft()
    draft.append("t", make_range_df(spark, 100, 100_000))
    [large_file] = draft.publish().files("t")
    for start in range(0, 100, 5):
        draft = store.draft()
        draft.append("t", make_range_df(spark, start, start + 5).repartition(3))
        files = draft.publish().files("t")
        assert large_file in files and len(files) <= MAX_SMALL_FILES + 1
    assert rows(store.snapshot()["t"], "id") == list(range(100_000))


def test_compaction_is_parallelized_across_available_cores(spark, store, monkeypatch):
    monkeypatch.setattr("tillhouse.sources.store.SMALL_FILE_BYTES", 100_000)
    draft = store.draft()
    draft.append(
        "t", spark.range(42_000, numPartitions=24).select(xxhash64("id").alias("id"))
    )
    draft.publish()
    compacted = store.draft().publish()
    assert len(compacted.files("t")) == min(2, spark.sparkContext.defaultParallelism)
    assert compacted["t"].distinct().count() == compacted["t"].count() == 42_000


def test_route_appends_rows_to_their_target_tables(spark, store):
    source_df = make_range_df(spark, 0, 5)
    draft = store.draft().ensure(
        dict.fromkeys(("low", "high", "unused"), source_df.schema)
    )
    for _ in range(2):
        draft.route(source_df, when(col("id") < 1, "low").when(col("id") > 2, "high"))
    draft.append("low", make_range_df(spark, 9, 10))
    tables = draft.publish()
    assert rows(tables["low"]) == [(0, "old"), (0, "old"), (9, "old")]
    assert rows(tables["high"], "id") == [3, 3, 4, 4] and tables.files("unused") == ()


def test_delete_keeps_rows_where_condition_is_null(spark, store):
    draft = store.draft()
    draft.append("t", make_range_df(spark, 0, 3))
    draft.delete_where("t", nullif(col("id"), lit(1)) > 0)
    assert rows(draft["t"], "id") == [0, 1]


def test_appended_columns_are_null_in_earlier_rows(spark, store):
    draft = store.draft()
    draft.append("t", spark.range(1))
    draft.append("t", make_range_df(spark, 1, 2))
    assert rows(draft.publish()["t"]) == [(0, None), (1, "old")]


@pytest.mark.parametrize("partitions", [[], ["note"]])
def test_delete_does_not_modify_imported_source_files(
    spark, store, tmp_path, partitions
):
    source = str(tmp_path / "an odd name 100%")
    make_range_df(spark, 0, 3).write.partitionBy(partitions).parquet(source)
    draft = store.draft()
    draft.adopt("t", make_range_df(spark, 0, 0).schema, source)
    draft.delete_keys("t", spark.range(1))
    assert rows(draft.publish()["t"]) == [(1, "old"), (2, "old")]
    assert rows(spark.read.parquet(source), "id") == [0, 1, 2]


def test_delete_keys_handles_special_characters_in_file_names(spark, store, tmp_path):
    source = tmp_path / "old sales+é 100%.parquet"
    pq.write_table(make_range_df(spark, 0, 2).toArrow(), source)
    draft = store.draft()
    draft.adopt("t", make_range_df(spark, 0, 0).schema, str(source))
    draft.delete_keys("t", spark.range(1))
    assert rows(draft["t"], "id") == [1]


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    draft = store.draft()
    draft.append("t", make_range_df(spark, 0, 2))
    draft.publish()
    copied_df = TableStore(
        spark, str(shutil.copytree(store.root, tmp_path / "copy"))
    ).snapshot()["t"]
    assert copied_df.count() == 2 and all(
        "/copy/" in file for file in copied_df.inputFiles()
    )


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3), "lasting")
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(
            spark, lambda: materialize(spark.range(3), "passing")
        )
        assert local(scoped_df.inputFiles()[0]).exists()
    assert not local(scoped_df.inputFiles()[0]).exists()
    assert unscoped_df.count() == 3
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert (
        checkpoint_dir is None
        or local(checkpoint_dir) in local(new_scratch_path(spark, "any")).parents
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "any")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_default_settings_are_temporary_and_do_not_override_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    with default_settings(spark, {configured_key: "77", unset_key: "77"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "77",
        )
    assert spark.conf.get(unset_key, None) is None


def test_is_tiny_requires_known_small_source_size(spark):
    large_df = spark.range(10**7)
    assert is_tiny(spark.range(1000))
    assert not is_tiny(large_df.filter("id = 1")) and not is_tiny(large_df.limit(1))
    assert not is_tiny(spark.sparkContext.parallelize([(1,)]).toDF("id long"))
