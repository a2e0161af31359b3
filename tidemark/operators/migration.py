"""Moves a log to a new one that numbers its messages afresh, and its ledger with it."""

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.operators.chunks import CHUNK_KEY, chunked_messages
from tidemark.operators.positions import count_below
from tidemark.schemas import LEDGER_KEY, LOG_SCHEMA, POSITION

PARTITION = ["topic", "partition"]


def chunk_counts(log: DataFrame) -> DataFrame:
    """Messages of every chunk of offsets, and of the partition's chunks before it."""
    counts = chunked_messages(log.select(*POSITION)).groupBy(*CHUNK_KEY).agg(F.count("*").alias("messages"))
    earlier = Window.partitionBy(*PARTITION).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("before", F.coalesce(F.sum("messages").over(earlier), F.lit(0)))


def renumbered(log: DataFrame, chunks: DataFrame) -> DataFrame:
    """Every message once, its offset replaced by the number of messages before it in its partition."""
    names = LOG_SCHEMA.fieldNames()
    within = F.row_number().over(Window.partitionBy(*CHUNK_KEY).orderBy("offset")) - 1
    rows = chunked_messages(log, *names).withColumn("_within", within).join(chunks, CHUNK_KEY)
    return rows.withColumn("offset", F.col("before") + F.col("_within")).select(*names)


def translated(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Current ledger rows with both positions in the renumbered log, beside the old ones.

    A position in a gap moves to the next message, one beyond the end to the end.
    """
    old = ledger.select(*LEDGER_KEY, F.col("from_offset").alias("old_from"), F.col("until_offset").alias("old_until"), "written_at")
    return count_below(log, old, ["old_from", "old_until"]).select(
        *LEDGER_KEY, "old_from", "old_until", F.col("below_old_from").alias("from_offset"),
        F.col("below_old_until").alias("until_offset"), "written_at")


def miscounted(new_log: DataFrame, chunks: DataFrame) -> DataFrame:
    """Partitions of the new log that are not numbered 0, 1, 2 and so on up to the messages they had before."""
    new = new_log.groupBy(*PARTITION).agg(F.count("*").alias("n"), F.min("offset").alias("first"), F.max("offset").alias("last"))
    had = chunks.groupBy(*PARTITION).agg(F.sum("messages").alias("had"))
    right = F.expr("n = had AND first = 0 AND last = had - 1")
    return had.join(new, PARTITION, "full").where(~F.coalesce(right, F.lit(False)))
