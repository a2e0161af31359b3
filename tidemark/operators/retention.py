"""How far an archived log can be trimmed while every consumer can still restart."""

from pyspark.sql import DataFrame, functions as F


def first_kept(log: DataFrame, current: DataFrame, keep_from_ms: int) -> DataFrame:
    """Per partition the lowest offset to keep.

    Kept is what has arrived since ``keep_from_ms`` (epoch ms), and what a
    consumer reads again when it restarts from its latest recorded batch.
    """
    new = F.unix_millis("timestamp") >= int(keep_from_ms)
    recent = log.groupBy("topic", "partition").agg(
        F.coalesce(F.min(F.when(new, F.col("offset"))), F.max("offset") + 1).alias("_recent"))
    latest = F.max(F.struct("batch_time_ms", "from_offset"))["from_offset"].alias("_restart")
    needed = (current.groupBy("consumer", "topic", "partition").agg(latest)
              .groupBy("topic", "partition").agg(F.min("_restart").alias("_restart")))
    # The smaller of both; nulls are passed over.
    return recent.join(needed, ["topic", "partition"], "left").select(
        "topic", "partition", F.least("_recent", "_restart").alias("first_kept"))


def broken_batches(log: DataFrame, current: DataFrame, kept_from: DataFrame) -> DataFrame:
    """Recorded batches whose replay would miss deleted messages: (consumer, batch_time_ms)."""
    partition = ["topic", "partition"]
    gone = (log.join(kept_from, partition).where("offset < first_kept")
            .groupBy(*partition).agg(F.max("offset").alias("_last_gone")))
    return (current.join(gone, partition).where("from_offset <= _last_gone")
            .select("consumer", "batch_time_ms").distinct())
