"""Size estimation for detecting tiny tables, such as the menu or a low-volume hour of sales.

Sizes come from query plan statistics, so no Spark job is triggered. Unknown sizes count as large.
"""

from pyspark.sql import DataFrame

# Tables up to this size can be broadcast without further checks.
MAX_TINY_BYTES = 8 * 2**20


def is_tiny(df: DataFrame) -> bool:
    return _estimate_size_bytes(df) <= MAX_TINY_BYTES


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the larger of the total input file size and Spark's size estimate for ``df``."""
    plan = df._jdf.queryExecution().optimizedPlan()
    scans = plan.collectLeaves()
    input_bytes = sum(scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))
    return max(input_bytes, plan.stats().sizeInBytes())
