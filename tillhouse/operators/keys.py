"""Uniqueness and referential integrity checks. Counts are pre-aggregated before any shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr, isnull

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.combine import union_all


def key_conflicts(incoming: DataFrame, existing: DataFrame, key: Column) -> DataFrame:
    """Return incoming values of a unique key that are duplicated or already in ``existing``."""
    key_value = key.alias("key_value")
    incoming_keys = incoming.select(key_value).dropna()
    existing_keys = existing.select(key_value).join(
        incoming_keys.distinct(), "key_value", "left_semi"
    )
    counts = _counts_by_side(
        "key_value", n_incoming=incoming_keys, n_stored=existing_keys
    )
    return counts.filter("n_incoming + n_stored > 1")


def check_referential_integrity(
    child: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Return one row counting child rows, null-key rows, orphan rows and missing parent keys."""
    is_orphan = expr(f"{key} IS NOT NULL AND parents = 0")
    return _counts_by_side(key, children=child, parents=parent).agg(
        sum_or_zero("children").alias("n_rows"),
        sum_or_zero("children", isnull(key)).alias("n_null"),
        sum_or_zero("children", is_orphan).alias("n_orphans"),
        count_if(is_orphan).alias("n_missing_keys"),
    )


def _counts_by_side(key: str, **sides: DataFrame) -> DataFrame:
    """Count rows per ``key`` value, with one count column for each named DataFrame."""
    tagged = union_all(
        df.selectExpr(key, f"'{name}' AS side") for name, df in sides.items()
    )
    return tagged.groupBy(key).agg(
        *(expr(f"count_if(side = '{name}') {name}") for name in sides)
    )
