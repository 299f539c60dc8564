"""A folder of Parquet tables, each stored as ``<name>.parquet``."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas


class TableProvider(Protocol):
    """Interface for looking up tables by name."""

    def __contains__(self, name: str) -> bool: ...

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class DataFolder:
    """Reads the tables named in ``schemas.TABLES`` with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return name in schemas.TABLES

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))


def create_local_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Convert local rows to a DataFrame of known size that needs no Python worker to scan."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
