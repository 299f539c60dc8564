"""Read and write CSV tables, stored as a single file or a folder of files, each with a header.

Values round-trip unchanged, including commas, quotes, line breaks and leading or trailing
whitespace. Null is written as an unquoted empty field and an empty string as ``""``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.operators.combine import broadcast_if_small
from tillhouse.operators.records import nan_to_null
from tillhouse.sources.scratch import materialize

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# The reader substitutes this for unquoted empty fields and parses it as null, so quoted empty
# fields remain empty strings. It is a Unicode noncharacter, so it won't collide with real data.
_NULL_SENTINEL = "\uffff"


def append_csv(rows: DataFrame, path: str) -> None:
    """Append rows to a CSV table, creating it if needed. Not idempotent: reruns add duplicates."""
    writer = nan_to_null(rows).write.mode("append").options(**_CSV_OPTIONS)
    writer.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, empty_as_null: bool = False
) -> DataFrame:
    """Read a CSV table, failing on malformed rows or a header that does not match ``schema``."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue="" if empty_as_null else _NULL_SENTINEL,
    )


def read_csv_by_header(
    spark: SparkSession, path: str, *schemas: StructType
) -> DataFrame:
    """Read a CSV table with columns in any order. Columns not in ``schemas`` are strings."""
    column_types = {
        field.name: field.dataType for schema in schemas for field in schema
    }
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    fields = [
        StructField(name, column_types.get(name, StringType())) for name in header
    ]
    return read_csv(spark, path, StructType(fields))


def with_line_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add a consecutive 0-based line number across a CSV table's files, ordered by file path."""
    position_cols = {
        "_file": col("_metadata.file_path"),
        output_col: monotonically_increasing_id(),
    }
    lines = materialize(df.withColumns(position_cols), "lines")
    file_stats = lines.groupBy("_file").agg(
        count("*").alias("n"), F.min(output_col).alias("first")
    )
    n_preceding_rows = F.sum("n").over(Window.orderBy("_file")) - col("n")
    offsets = file_stats.select(
        "_file", (n_preceding_rows - col("first")).alias("_shift")
    )
    joined = lines.join(broadcast_if_small(materialize(offsets, "files")), "_file")
    return joined.select(
        *df.columns, (col(output_col) + col("_shift")).alias(output_col)
    )
