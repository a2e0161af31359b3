"""Batches over a stored message log: assignment, ranges, snapshots and counts.

A stored log is the Kafka source's columns archived as a table. Repeated rows
of one (topic, partition, offset) are copies of one message, so every
operator first reduces the log to distinct messages, keeping only the columns
it needs so the de-duplicating shuffle stays narrow.
"""

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions.batches import batch_time_ms, check_interval, epoch_ms, ms_to_timestamp
from tidemark.functions.decode import utf8_text
from tidemark.schemas import POSITION


def messages(log: DataFrame, *cols: str) -> DataFrame:
    """Distinct messages by (topic, partition, offset), with ``cols`` kept.

    Rows repeated at one log position are copies of one message, so the
    distinct rows of the kept columns are the distinct messages. Grouping on
    the whole row keeps the de-duplication a hash aggregation with map-side
    partial aggregation. Positions whose copies disagree are a data error that
    ``sinks.log_table.split_clean`` quarantines.
    """
    return log.select(*POSITION, *[c for c in cols if c not in POSITION]).distinct()


def of_topics(log: DataFrame, topics) -> DataFrame:
    """Rows of the named topics (exact names); ``None`` keeps all topics."""
    if topics is None:
        return log
    return log.where(F.col("topic").isin(list(topics)))


def assign_batches(msgs: DataFrame, interval_ms: int) -> DataFrame:
    """Add ``batch_time_ms``: the end of the fixed-interval batch of each message."""
    return msgs.withColumn("batch_time_ms", batch_time_ms(F.col("timestamp"), interval_ms))


def batch_bounds(log: DataFrame, interval_ms: int):
    """First and last batch holding a message, or ``(None, None)`` for an empty log.

    Reads only the timestamp column; two numbers reach the driver.
    """
    row = log.agg(F.min(epoch_ms(F.col("timestamp"))).alias("lo"),
                  F.max(epoch_ms(F.col("timestamp"))).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None, None
    i = check_interval(interval_ms)
    return (row["lo"] // i + 1) * i, (row["hi"] // i + 1) * i


def batch_sequence(lo: int, hi: int, interval_ms: int):
    """Column expression: the array of every batch end from ``lo`` to ``hi``."""
    return F.sequence(F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint"), F.lit(interval_ms).cast("bigint"))


def active_ranges(msgs: DataFrame, interval_ms: int) -> DataFrame:
    """Per batch and partition with messages: smallest offset, 1 + largest, count."""
    return (assign_batches(msgs, interval_ms)
            .groupBy("batch_time_ms", "topic", "partition")
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
                 F.count("*").alias("records")))


def partition_starts(msgs: DataFrame) -> DataFrame:
    """Per partition: its first retained offset."""
    return msgs.groupBy("topic", "partition").agg(F.min("offset").alias("first_offset"))


def snapshot(log: DataFrame, interval_ms: int, with_records: bool = False) -> DataFrame:
    """Full per-batch snapshot: every partition in every batch, idle ones included.

    Batches run over every multiple of the interval from the first to the last
    batch holding a message. ``until_offset`` is 1 + the largest offset seen in
    batches up to this one (the partition's first offset before that);
    ``from_offset`` is the previous batch's ``until_offset``. The grid is laid
    out by exploding each partition's batch sequence, and the carry is a
    window over (batch x partition) aggregates, never over messages.
    """
    lo, hi = batch_bounds(log, interval_ms)
    base = log.select("topic", "partition", "offset", "timestamp")
    # Range bounds are the same with or without repeated rows; only record
    # counts need distinct messages, and only then is the log de-duplicated.
    act = active_ranges(messages(base, "timestamp") if with_records else base, interval_ms)
    if lo is None:
        cols = ["batch_time_ms", "topic", "partition", "from_offset", "until_offset"]
        return act.select(*cols + (["records"] if with_records else []))
    return carry_snapshot(act, partition_starts(base), lo, hi, interval_ms, with_records)


def carry_snapshot(act: DataFrame, starts: DataFrame, lo: int, hi: int, interval_ms: int,
                   with_records: bool = False) -> DataFrame:
    """Chain per-batch end offsets into full snapshot ranges.

    ``act``: (batch_time_ms, topic, partition, until_offset[, records]) for
    batches with messages; ``starts``: (topic, partition, first_offset), the
    seed of every known partition. Every batch from ``lo`` to ``hi`` gets a row
    per partition.
    """
    cols = ["batch_time_ms", "topic", "partition", "from_offset", "until_offset"]
    a = act.select("batch_time_ms", "topic", "partition", F.col("until_offset").alias("_until"),
                   (F.col("records") if "records" in act.columns else F.lit(None).cast("bigint")).alias("_n"))
    grid = starts.select("topic", "partition", "first_offset",
                         F.explode(batch_sequence(lo, hi, interval_ms)).alias("batch_time_ms"))
    j = grid.join(a, ["batch_time_ms", "topic", "partition"], "left")
    upto = Window.partitionBy("topic", "partition").orderBy("batch_time_ms")
    j = j.withColumn("until_offset", F.greatest(F.col("first_offset"), F.coalesce(
        F.max("_until").over(upto.rowsBetween(Window.unboundedPreceding, 0)), F.col("first_offset"))))
    j = j.withColumn("from_offset", F.coalesce(F.lag("until_offset").over(upto), F.col("first_offset")))
    if with_records:
        j = j.withColumn("records", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint"))
        cols = cols + ["records"]
    return j.select(*cols)


def progress(log: DataFrame, interval_ms: int) -> DataFrame:
    """Snapshot ranges with per-partition and per-batch record counts."""
    snap = snapshot(log, interval_ms, with_records=True)
    w = Window.partitionBy("batch_time_ms")
    return snap.withColumn("batch_records", F.sum("records").over(w))


def batch_counts(log: DataFrame, interval_ms: int, topics=None) -> DataFrame:
    """Records of every batch from the first to the last, 0 for empty batches."""
    log = of_topics(log, topics)
    lo, hi = batch_bounds(log, interval_ms)
    spark = log.sparkSession
    counts = (assign_batches(messages(log, "timestamp"), interval_ms)
              .groupBy("batch_time_ms").agg(F.count("*").alias("records")))
    if lo is None:
        return counts
    i = check_interval(interval_ms)
    every = spark.range(lo // i, hi // i + 1).select((F.col("id") * F.lit(i)).alias("batch_time_ms"))
    return (every.join(counts, "batch_time_ms", "left")
            .select("batch_time_ms", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


def batch_assignment(log: DataFrame, interval_ms: int) -> DataFrame:
    """Every distinct message with its batch end in epoch ms and as a timestamp."""
    return (assign_batches(messages(log, "timestamp"), interval_ms)
            .select("topic", "partition", "offset", "batch_time_ms",
                    ms_to_timestamp(F.col("batch_time_ms")).alias("batch_end")))


def preview(log: DataFrame, interval_ms: int, n: int = 10,
            order=("topic", "partition", "offset")) -> DataFrame:
    """The first ``n`` messages of every batch in a repeatable order, decoded.

    ``row_number() <= n`` lets Spark plan a per-group limit (WindowGroupLimit)
    ahead of the shuffle, so each batch moves at most ``n`` rows per task.
    """
    msgs = assign_batches(messages(log, "timestamp", "key", "value"), interval_ms)
    w = Window.partitionBy("batch_time_ms").orderBy(*order)
    return (msgs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("batch_time_ms", F.col("rank").cast("int").alias("rank"), "topic", "partition", "offset",
                    utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value")))
