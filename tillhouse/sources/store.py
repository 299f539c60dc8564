"""Parquet tables with atomic multi-table commits.

Data files are immutable and never deleted. A versioned JSON manifest in ``_versions`` lists each
table's files, and readers use the latest manifest. A job writes new files and then publishes the
next manifest with a single rename, so partial writes from a failed job are never visible.
A store supports one writer at a time; a second, concurrent writer fails to publish.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from posixpath import basename, dirname
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillhouse.functions.columns import holds
from tillhouse.operators.key_sets import KeySet
from tillhouse.session import run_concurrently
from tillhouse.sources.files import HadoopPath, get_input_paths
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import create_local_dataframe

# A table's small files are compacted once their count exceeds this limit.
MAX_SMALL_FILES = 16
SMALL_FILE_BYTES = 32 * 2**20
# Most of the data is hex IDs, which compress poorly with Spark's default codec.
COMPRESSION = "zstd"

Transform = Callable[[DataFrame], DataFrame]


class PublishConflict(RuntimeError):
    """Another job published this version first. A retry starts from that job's result."""


@dataclass(frozen=True)
class RewriteResult:
    """The existing rows that a change was applied to, and the rows that replaced them."""

    before: DataFrame
    after: DataFrame


@dataclass(frozen=True)
class _Table:
    schema: StructType
    files: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableStore:
    """A folder of published tables. ``on_write`` is called with the table name after each write."""

    spark: SparkSession
    root: str
    on_write: Callable[[str], None] | None = None

    def _manifest(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/_versions/{version:010d}.json")

    def _newest(self) -> tuple[int, dict[str, _Table], dict[str, int], dict[str, int]]:
        names = HadoopPath(self.spark, f"{self.root}/_versions").children()
        version = max(
            (int(name[:-5]) for name in names if name.endswith(".json")), default=0
        )
        if version == 0:
            return 0, {}, {}, {}
        manifest = json.loads(self._manifest(version).read_text())
        tables = {
            name: _Table(StructType.fromJson(table["schema"]), tuple(table["files"]))
            for name, table in manifest["tables"].items()
        }
        return version, tables, manifest["progress"], manifest.get("small_files", {})

    def snapshot(self) -> "Snapshot":
        """Return the latest published snapshot, isolated from later writes."""
        return Snapshot(self, *self._newest())

    def draft(self) -> "Draft":
        """Return a draft for staging changes on top of the latest published version."""
        return Draft(self, *self._newest())


class Snapshot(Mapping[str, DataFrame]):
    """One version of a store. ``progress`` holds counters, such as a stream's last batch ID."""

    def __init__(
        self,
        store: TableStore,
        version: int,
        tables: dict[str, _Table],
        progress: dict[str, int],
        small_files: dict[str, int],
    ):
        self.store = store
        self.version = version
        self.progress = progress
        self._tables = tables
        self._small_files = small_files

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self.files(name))

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)

    def files(self, name: str) -> tuple[str, ...]:
        """Return a table's data file paths. Paths inside the store are relative to its root."""
        if name not in self:
            raise KeyError(f"{self.store.root} has no table {name}")
        return self._tables[name].files

    def with_file_names(self, name: str) -> DataFrame:
        """Return a table with a ``_file`` column, which ``merge`` uses to find files to rewrite."""
        file_name = col("_metadata.file_name") if self.files(name) else lit("")
        return self[name].withColumn("_file", file_name)

    def _read(self, name: str, files: Sequence[str]) -> DataFrame:
        spark = self.store.spark
        schema = self._tables[name].schema
        if not files:
            return create_local_dataframe(spark, schema)
        paths = [
            file if ":/" in file else f"{self.store.root}/{file}" for file in files
        ]
        return spark.read.schema(schema).parquet(*paths)


class Draft(Snapshot):
    """Staged, unpublished changes. Different tables may be modified from different threads."""

    def ensure(self, tables: Mapping[str, StructType]) -> "Draft":
        """Add any missing tables and columns. New columns are null in existing rows."""
        for name, schema in tables.items():
            table = self._tables.get(name, _Table(StructType()))
            new_fields = [
                field for field in schema if field.name not in table.schema.names
            ]
            self._tables[name] = _Table(
                StructType(table.schema.fields + new_fields), table.files
            )
        return self

    def adopt(self, name: str, schema: StructType, path: str) -> None:
        """Create a table from existing Parquet data, which is shared and never modified."""
        spark = self.store.spark
        df = spark.read.schema(schema).parquet(path)
        files = get_input_paths(df)
        source_path = str(HadoopPath(spark, path))
        if all(source_path in (file, dirname(file)) for file in files):
            self._tables[name] = _Table(schema, tuple(files))
        else:
            # Copy the data: a file list would lose the partition columns encoded in folder names.
            self.replace(name, df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the written rows. New columns are null in existing rows."""
        table = self.ensure({name: df.schema})._tables[name]
        return self._write(name, df, table.schema, table.files)

    def route(self, df: DataFrame, target_table: Column) -> None:
        """Append each row to its ``target_table`` in one pass, dropping rows with a null target."""
        folder = self._new_folder("routed")
        routed_df = df.withColumn("to", target_table).filter(col("to").isNotNull())
        writer = routed_df.write.partitionBy("to")
        writer.parquet(f"{self.store.root}/{folder}", compression=COMPRESSION)
        for name, table in list(self._tables.items()):
            if new_files := self._parquet_files(f"{folder}/to={name}"):
                self._record(name, _Table(table.schema, (*table.files, *new_files)))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._write(name, df, df.schema, ())

    def merge(
        self,
        name: str,
        keys_df: DataFrame,
        merge_fn: Transform,
        among: DataFrame | None = None,
    ) -> RewriteResult:
        """Upsert by replacing the rows matching ``keys_df`` with the result of ``merge_fn``.

        Only the key columns are scanned table-wide. To skip that scan, pass ``among``, a subset of
        ``with_file_names`` that must include every matching row. Only files with a matching key
        are rewritten. Their unmatched rows are written separately from the merged rows, keeping
        cold data out of the files that the next load is likely to rewrite.
        """
        key_set = _to_key_set(keys_df) if self.files(name) else KeySet(keys_df)
        schema = self._tables[name].schema
        files = self._files_with(name, key_set.matching, among)
        existing_df = self._read(name, files)
        merged, unmatched = run_concurrently(
            self.store.spark,
            lambda: self._save(
                name, merge_fn(key_set.matching(existing_df)).select(schema.names)
            ),
            lambda: self._save(name, key_set.others(existing_df)) if files else [],
        )
        self._record(
            name, _Table(schema, (*self._untouched(name, files), *unmatched, *merged))
        )
        return RewriteResult(key_set.matching(existing_df), self._read(name, merged))

    def delete_keys(self, name: str, keys_df: DataFrame) -> RewriteResult:
        """Delete the rows whose key is in ``keys_df``."""
        key_set = _to_key_set(keys_df)
        return self._rewrite(
            name, self._files_with(name, key_set.matching), key_set.others
        )

    def delete_where(self, name: str, condition: Column) -> RewriteResult:
        """Delete the rows where ``condition`` is true. Rows where it is null are retained."""
        affected_files = self._files_with(name, lambda df: df.filter(condition))
        return self._rewrite(
            name, affected_files, lambda df: df.filter(~holds(condition))
        )

    def publish(self) -> Snapshot:
        """Compact tables with too many small files, then commit all changes atomically."""
        to_compact = [name for name in self if self._is_scattered(name)]
        if to_compact:
            run_concurrently(
                self.store.spark, *(partial(self._compact, name) for name in to_compact)
            )
        tables = {
            name: {"schema": table.schema.jsonValue(), "files": table.files}
            for name, table in self._tables.items()
        }
        small_files = {
            file: self._small_files[file] for name in self for file in self._small(name)
        }
        manifest = {
            "tables": tables,
            "progress": self.progress,
            "small_files": small_files,
        }
        version = self.version + 1
        try:
            self.store._manifest(version).write_once(json.dumps(manifest))
        except FileExistsError as error:
            raise PublishConflict(
                f"{self.store.root} already has version {version}"
            ) from error
        return Snapshot(
            self.store, version, dict(self._tables), dict(self.progress), small_files
        )

    def _small(self, name: str) -> list[str]:
        return [file for file in self.files(name) if file in self._small_files]

    def _is_scattered(self, name: str) -> bool:
        """Return whether to compact the table, deferring if this draft wrote most small files.

        Otherwise a table just rewritten by a merge would immediately be rewritten again.
        """
        small_files = self._small(name)
        n_draft_files = sum(
            f"/{self.version + 1:010d}-" in file for file in small_files
        )
        return (
            len(small_files) > MAX_SMALL_FILES and n_draft_files <= len(small_files) / 2
        )

    def _compact(self, name: str) -> None:
        files = self._small(name)
        size_ratio = sum(map(self._small_files.get, files)) / SMALL_FILE_BYTES
        # Each partition writes one file. Use idle cores too, as long as output files stay large.
        n_cores = self.store.spark.sparkContext.defaultParallelism
        n_partitions = max(int(size_ratio / 4) + 1, min(int(size_ratio / 1.5), n_cores))
        self._rewrite(name, files, lambda df: df.coalesce(n_partitions))

    def _files_with(
        self, name: str, filter_fn: Transform, among: DataFrame | None = None
    ) -> list[str]:
        """Return the table's files that contain at least one row selected by ``filter_fn``."""
        if not (files := self.files(name)):
            return []
        df = self.with_file_names(name) if among is None else among
        # Safe to collect: at most one row per file already listed in the manifest.
        matches = {
            unquote(file)
            for (file,) in filter_fn(df).select("_file").distinct().collect()
        }
        return [file for file in files if basename(file) in matches]

    def _untouched(self, name: str, affected_files: Sequence[str]) -> list[str]:
        return sorted(set(self.files(name)) - set(affected_files))

    def _rewrite(
        self, name: str, files: Sequence[str], transform: Transform
    ) -> RewriteResult:
        schema = self._tables[name].schema
        old_df = self._read(name, files)
        new_df = transform(old_df).select(schema.names)
        return RewriteResult(
            old_df, self._write(name, new_df, schema, self._untouched(name, files))
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        schema: StructType,
        retained_files: Sequence[str],
    ) -> DataFrame:
        new_files = self._save(name, df)
        self._record(name, _Table(schema, (*retained_files, *new_files)))
        return self._read(name, new_files)

    def _save(self, name: str, df: DataFrame) -> list[str]:
        folder = self._new_folder(name)
        df.write.parquet(f"{self.store.root}/{folder}", compression=COMPRESSION)
        return self._parquet_files(folder)

    def _new_folder(self, parent: str) -> str:
        return f"{parent}/{self.version + 1:010d}-{uuid4().hex}"

    def _parquet_files(self, folder: str) -> list[str]:
        sizes = HadoopPath(self.store.spark, f"{self.store.root}/{folder}").sizes()
        files = {
            f"{folder}/{name}": sizes[name]
            for name in sizes
            if name.endswith(".parquet")
        }
        self._small_files |= {
            file: size for file, size in files.items() if size < SMALL_FILE_BYTES
        }
        return sorted(files)

    def _record(self, name: str, table: _Table) -> None:
        self._tables[name] = table
        if self.store.on_write:
            self.store.on_write(name)


def _to_key_set(keys_df: DataFrame) -> KeySet:
    return KeySet.of(materialize(keys_df.distinct(), "keys"))
