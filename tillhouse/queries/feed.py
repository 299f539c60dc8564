"""Queries on the feed's record types and branch fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.operators import branches, records
from tillhouse.operators.splitting import split_feed
from tillhouse.sources.tables import DataFolder


def split_record_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed by record type; list each type's retained columns and their completeness."""
    split = split_feed(DataFolder(spark, data_dir)["raw_records"])
    return split.kept_columns.filter(col("column_name") != "feed_seq")


def record_kind_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of sales, expenses and other records in each batch."""
    return records.compute_record_type_shares(
        DataFolder(spark, data_dir)["raw_records"]
    )


def branch_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired branch fields of each sale and expense, flagging changed branch names."""
    tables = DataFolder(spark, data_dir)
    raw_records = records.select_sales_and_expenses(tables["raw_records"])
    raw_records = raw_records.withColumn("sent", col("branch_name"))
    return branches.repair_branches(raw_records, tables["branch_registry"]).select(
        "feed_seq",
        "record_type",
        "branch_id",
        "branch_name",
        when(records.is_sale(), col("branch_manager")).alias("branch_manager"),
        "resolved",
        (~col("branch_name").eqNullSafe(col("sent"))).alias("name_changed"),
    )


def unresolved_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch ids in the feed that are missing from the registry."""
    tables = DataFolder(spark, data_dir)
    raw_records = records.select_sales_and_expenses(tables["raw_records"])
    return branches.unresolved_branches(
        raw_records, tables["branch_registry"], "feed_seq"
    )
