"""The stored offset ledger: a Parquet table partitioned by consumer and batch.

Each (consumer, batch_time_ms) is one partition folder, written by dynamic
partition overwrite: writing a batch again replaces that batch's folder and
leaves every other batch untouched, so a retried batch never adds copies.

A recorded batch is started. It is finished once its data is delivered, which
one more row in its folder marks. Writing the batch again removes that row, so
a batch that is read again counts as started until it is delivered again.
"""

from pyspark.sql import DataFrame, functions as F

from tidemark.schemas import LEDGER_SCHEMA
from tidemark.sinks.storage import read_written

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]


def write_batches(entries: DataFrame, path: str) -> None:
    """Store ledger rows; every (consumer, batch) present is replaced as a whole."""
    rows = entries
    if "written_at" not in rows.columns:
        rows = rows.withColumn("written_at", F.current_timestamp())
    # One task per (consumer, batch): each batch's entry is a single file.
    (rows.select(*LEDGER_COLUMNS).repartition("consumer", "batch_time_ms").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("consumer", "batch_time_ms").parquet(path))


def read(spark, path: str) -> DataFrame:
    """The ledger's rows, none before its first write. Consumer names stay text, whatever they look like."""
    return _rows(spark, path).where("topic IS NOT NULL")


def _rows(spark, path: str) -> DataFrame:
    return read_written(spark, path, LEDGER_SCHEMA).select(*LEDGER_COLUMNS)


def finish_batches(batches: DataFrame, path: str) -> None:
    """Mark recorded (consumer, batch_time_ms) as delivered: a row without a topic joins their entries."""
    marks = batches.select("consumer", "batch_time_ms").distinct().withColumn("written_at", F.current_timestamp())
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields if f.name not in marks.columns]
    (marks.select("*", *missing).select(*LEDGER_COLUMNS).repartition("consumer", "batch_time_ms")
     .write.mode("append").partitionBy("consumer", "batch_time_ms").parquet(path))


def restart_batch(spark, path: str, consumer: str) -> int | None:
    """Where a consumer goes on: its oldest unfinished batch, else its latest one; None if it never recorded any."""
    batches = (_rows(spark, path).where(F.col("consumer") == consumer).groupBy("batch_time_ms")
               .agg(F.count_if(F.col("topic").isNull()).alias("finished")))
    return batches.agg(F.coalesce(F.min(F.when(F.col("finished") == 0, F.col("batch_time_ms"))), F.max("batch_time_ms"))).first()[0]


def read_consumer(spark, path: str, consumer: str) -> DataFrame:
    """The ledger rows of one consumer; the filter prunes the other consumers' folders."""
    return read(spark, path).where(F.col("consumer") == consumer)


def snapshot_entries(snapshot: DataFrame, consumer: str) -> DataFrame:
    """Ledger rows of a consumer from a snapshot of (batch, topic, partition) ranges."""
    return snapshot.select(F.lit(consumer).alias("consumer"), "batch_time_ms", "topic", "partition",
                           "from_offset", "until_offset")
