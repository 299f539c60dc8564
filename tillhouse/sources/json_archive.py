"""JSON Lines archive of cleaned records, partitioned as ``record_type=KIND/run_day=yyyy-MM-dd``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.times import parse_time
from tillhouse.operators.records import EXPENSE, SALE, nan_to_null
from tillhouse.session import run_concurrently, default_settings

UNKNOWN_DAY = "unknown"

# Each task keeps one writer open per day partition up to this limit, then falls back to sorting.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

_MANIFEST_FIELDS = schemas.schema(
    batch_id=schemas.STRING,
    ingested_at=schemas.STRING,
    total_amount=schemas.DOUBLE,
    amount=schemas.DOUBLE,
)


def write_archive(sales: DataFrame, expenses: DataFrame, folder: str) -> None:
    """Append sales and expenses, partitioned by ``ingested_at`` date ('unknown' if unparseable).

    Rows are not repartitioned by day first, so a high-volume day stays spread across tasks.
    """

    def write_records(record_type: str, df: DataFrame) -> None:
        day = coalesce(
            parse_time("ingested_at").cast("date").cast("string"), lit(UNKNOWN_DAY)
        )
        output_df = nan_to_null(df).withColumn("run_day", day)
        writer = output_df.write.mode("append").partitionBy("run_day")
        writer.json(f"{folder}/record_type={record_type}", ignoreNullFields=False)

    spark = sales.sparkSession
    with default_settings(spark, _CONCURRENT_WRITER_SETTINGS):
        run_concurrently(
            spark,
            lambda: write_records(SALE, sales),
            lambda: write_records(EXPENSE, expenses),
        )


def read_archive(spark: SparkSession, folder: str, fields: StructType) -> DataFrame:
    """Read the given fields of all archived records, plus ``record_type`` and ``run_day``."""
    data_schema = StructType([field for field in fields if field.name != "record_type"])
    read_schema = schemas.schema(
        data_schema, record_type=schemas.STRING, run_day=schemas.STRING
    )
    return spark.read.schema(read_schema).json(folder, mode="FAILFAST")


def build_archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return record and batch counts, ingestion time range and total amount per partition."""
    amount = when(col("record_type") == SALE, col("total_amount")).otherwise(
        col("amount")
    )
    records = read_archive(spark, folder, _MANIFEST_FIELDS)
    return (
        records.withColumn("ingested_at", parse_time("ingested_at"))
        .groupBy("record_type", "run_day")
        .agg(
            count("*").alias("n_records"),
            count_distinct("batch_id").alias("n_batches"),
            F.min("ingested_at").alias("window_start"),
            F.max("ingested_at").alias("window_end"),
            sum_or_zero(amount).alias("amount_sum"),
        )
    )
