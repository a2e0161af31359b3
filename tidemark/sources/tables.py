"""Read the stored tables a job works on, by folder and table name."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def topic_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_log")


def offset_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "offset_ledger")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def status_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "status_archive")


def restart_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "restart_requests")
