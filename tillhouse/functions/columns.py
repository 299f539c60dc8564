"""Column helpers, including support for passing a Column or its name as Spark functions allow."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def holds(condition: ColumnOrName) -> Column:
    """Return ``condition`` with nulls treated as false."""
    return coalesce(condition, lit(False))


def null_to_empty(name: str) -> Column:
    """Replace nulls with empty strings, for grouping keys that must be non-null."""
    return coalesce(name, lit("")).alias(name)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]
