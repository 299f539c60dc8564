"""File I/O queries for the landing folder, branch registry, staging CSVs and JSON archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse import schemas
from tillhouse.operators.branches import with_region_sizes, with_regions
from tillhouse.queries.inputs import create_landing_folder
from tillhouse.reports.feed import build_feed_dashboard
from tillhouse.sources import landing
from tillhouse.sources.csv_tables import append_csv, read_csv
from tillhouse.sources.json_archive import build_archive_manifest, write_archive
from tillhouse.sources.lists import ReferenceDataFolder
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import DataFolder

PULL_TIME = datetime(2026, 6, 24, 18)


def batch_records_flattened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid batch files into one row per record, with its source file and position."""
    batches = landing.read_batches(
        spark, create_landing_folder(DataFolder(spark, data_dir))
    )
    return landing.flatten_records(batches).drop("last_modified")


def recent_batch_discovery(
    spark: SparkSession, data_dir: str, now: datetime = PULL_TIME, minutes: int = 1440
) -> DataFrame:
    """List files that landed in the lookback window, scanning the date partitions it overlaps."""
    window = landing.PullWindow.look_back(now, minutes)
    batches = landing.read_batches(
        spark, create_landing_folder(DataFolder(spark, data_dir)), window
    )
    partition_date = landing.folder_day().alias("folder_day")
    return batches.select("object_key", partition_date, "last_modified", "n_records")


def batch_provenance(
    spark: SparkSession, data_dir: str, now: datetime = PULL_TIME
) -> DataFrame:
    """Return the ingestion manifest with each file's timestamps, record count and status."""
    batches = landing.parse_batches(DataFolder(spark, data_dir)["batch_files"])
    return landing.build_file_manifest(batches, now)


def raw_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, failed transactions and expenses per branch from the raw landing files."""
    data = DataFolder(spark, data_dir)
    records = landing.flatten_records(
        landing.read_batches(spark, create_landing_folder(data))
    )
    return build_feed_dashboard(records, data["branch_registry"])


def registry_regions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read the registry from CSV and add each branch's region and that region's branch count."""
    data = DataFolder(spark, data_dir)
    reference_data = ReferenceDataFolder(spark, new_scratch_path(spark, "lists"))
    append_csv(data["branch_registry"], reference_data.path("branch_registry"))
    return with_region_sizes(
        with_regions(reference_data["branch_registry"], data["state_regions"], strict)
    )


def cleaned_csv_append(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Append the staged sales to CSV ``runs`` times and count the copies of each row read back."""
    csv_path = new_scratch_path(spark, "handover")
    sales = DataFolder(spark, data_dir)["staged_sales"]
    for _ in range(runs):
        append_csv(sales, csv_path)
    csv_df = read_csv(spark, csv_path, schemas.STAGED_SALES, empty_as_null=True)
    return csv_df.groupBy(csv_df.columns).agg(count("*").alias("copies"))


def processed_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the staged rows as JSON by record type and date, and return the archive manifest."""
    data = DataFolder(spark, data_dir)
    archive_dir = new_scratch_path(spark, "processed")
    write_archive(data["staged_sales"], data["staged_expenses"], archive_dir)
    return build_archive_manifest(spark, archive_dir)
