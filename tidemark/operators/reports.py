"""Health reports over the stored log and the ledger.

Partition-level statistics that need an order over offsets (gaps between
consecutive offsets, the running maximum timestamp) are computed in two
levels: inside fixed offset chunks by a window, and across chunks by a window
over one row per chunk. A hot partition is thus spread over many tasks.
"""

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions.batches import batch_time_ms
from tidemark.functions.decode import utf8_text
from tidemark.operators.log import active_ranges, messages, snapshot
from tidemark.operators.chunks import chunk_of, chunked_messages
from tidemark.operators.ledger import audit_chain
from tidemark.operators.positions import count_below
from tidemark.schemas import POSITION


def duplicate_positions(log: DataFrame) -> DataFrame:
    """Positions stored more than once, and whether all copies agree.

    Rows are first grouped on every column (null equal to null, bytes exact),
    which collapses identical copies on the map side; a position whose copies
    agree then has exactly one distinct row.
    """
    shapes = log.groupBy(*log.columns).agg(F.count("*").alias("_n"))
    return (shapes.groupBy(*POSITION)
            .agg(F.sum("_n").alias("copies"), F.count("*").alias("_shapes"))
            .where(F.col("copies") > 1)
            .select(*POSITION, F.col("copies").cast("bigint").alias("copies"),
                    (F.col("_shapes") == 1).alias("identical")))


def offset_gaps(log: DataFrame) -> DataFrame:
    """Per partition: first and last offset, messages, missing offsets, largest gap."""
    m = chunked_messages(log)
    inner = Window.partitionBy("topic", "partition", "_c").orderBy("offset")
    gaps_in = (m.withColumn("_d", F.col("offset") - F.lag("offset").over(inner) - 1)
               .groupBy("topic", "partition", "_c")
               .agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"), F.count("*").alias("_n"),
                    F.max("_d").alias("_gap_in")))
    across = Window.partitionBy("topic", "partition").orderBy("_c")
    per_chunk = gaps_in.withColumn("_gap_across", F.col("_lo") - F.lag("_hi").over(across) - 1)
    return (per_chunk.groupBy("topic", "partition")
            .agg(F.min("_lo").alias("first_offset"), F.max("_hi").alias("last_offset"),
                 F.sum("_n").alias("messages"),
                 F.greatest(F.coalesce(F.max("_gap_in"), F.lit(0)),
                            F.coalesce(F.max("_gap_across"), F.lit(0))).alias("largest_gap"))
            .select("topic", "partition", "first_offset", "last_offset", "messages",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
                    F.col("largest_gap").cast("bigint").alias("largest_gap")))


def late_messages(log: DataFrame) -> DataFrame:
    """Messages with a timestamp earlier than that of some lower offset.

    ``prior_max`` is the largest timestamp among lower offsets of the partition:
    the larger of the running maximum inside the offset chunk and the maximum
    of all earlier chunks. Ties are not late.
    """
    m = chunked_messages(log, "timestamp")
    inner = (Window.partitionBy("topic", "partition", "_c").orderBy("offset")
             .rowsBetween(Window.unboundedPreceding, -1))
    m = (m.withColumn("_prior_in", F.max("timestamp").over(inner))
         .withColumn("_mx", F.max("timestamp").over(Window.partitionBy("topic", "partition", "_c"))))
    # Chunk maxima come from the same shuffled messages; the prefix over
    # earlier chunks is a window over one row per chunk.
    earlier = Window.partitionBy("topic", "partition").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (m.groupBy("topic", "partition", "_c").agg(F.max("_mx").alias("_mx"))
              .withColumn("_prior_chunks", F.max("_mx").over(earlier)).drop("_mx"))
    j = m.join(chunks, ["topic", "partition", "_c"])
    prior = F.greatest(F.col("_prior_in"), F.col("_prior_chunks"))
    return (j.withColumn("prior_max", prior).where(F.col("timestamp") < F.col("prior_max"))
            .select("topic", "partition", "offset", "timestamp", "prior_max",
                    (F.unix_millis("prior_max") - F.unix_millis("timestamp")).alias("lateness_ms")))


def partition_load(log: DataFrame) -> DataFrame:
    """Spread of messages over partitions and the dominant key of each.

    Key counts are a partial-then-final aggregation, so a hot key is reduced on
    the map side before any shuffle. The top key is the most frequent non-null
    key (exact bytes), ties to the smallest bytes.
    """
    m = messages(log, "key")
    per_key = m.groupBy("topic", "partition", "key").agg(F.count("*").alias("_n"))
    top = F.min(F.when(F.col("key").isNotNull(), F.struct((-F.col("_n")).alias("neg"), F.col("key").alias("k"))))
    per_part = (per_key.groupBy("topic", "partition")
                .agg(F.sum("_n").alias("messages"), top.alias("_top"),
                     F.sum(F.when(F.col("key").isNull(), F.col("_n")).otherwise(0)).alias("null_keys")))
    topic_total = Window.partitionBy("topic")
    return per_part.select(
        "topic", "partition", "messages",
        (F.col("messages") / F.sum("messages").over(topic_total)).alias("share"),
        utf8_text(F.col("_top.k")).alias("top_key"), (-F.col("_top.neg")).alias("top_key_messages"),
        F.col("null_keys").cast("bigint").alias("null_keys"))


def heavy_keys(log: DataFrame, interval_ms: int = 86_400_000, min_share: float = 0.02) -> DataFrame:
    """Keys carrying at least ``min_share`` of a batch's messages (exact counts).

    Counting (batch, key) pairs is a partial aggregation: the hot key collapses
    to one row per task before the shuffle.
    """
    m = messages(log, "timestamp", "key").withColumn("batch_time_ms", batch_time_ms(F.col("timestamp"), interval_ms))
    per_key = m.where(F.col("key").isNotNull()).groupBy("batch_time_ms", "key").agg(F.count("*").alias("messages"))
    totals = m.groupBy("batch_time_ms").agg(F.count("*").alias("_total"))
    return (per_key.join(totals, "batch_time_ms")
            .withColumn("share", F.col("messages") / F.col("_total"))
            .where(F.col("share") >= F.lit(min_share))
            .select("batch_time_ms", utf8_text(F.col("key")).alias("key"), "messages", "share"))


def distinct_keys(log: DataFrame, interval_ms: int, rsd: float = 0.02) -> DataFrame:
    """Per batch and topic: exact message count, estimated distinct keys (HyperLogLog++)."""
    m = messages(log, "timestamp", "key").withColumn("batch_time_ms", batch_time_ms(F.col("timestamp"), interval_ms))
    return (m.groupBy("batch_time_ms", "topic")
            .agg(F.count("*").alias("messages"), F.approx_count_distinct("key", rsd).alias("distinct_keys")))


def consumer_lag(current: DataFrame, log: DataFrame) -> DataFrame:
    """How far each consumer's last recorded position trails the end of the log."""
    last = F.max(F.struct("batch_time_ms", "until_offset")).alias("l")
    pos = (current.groupBy("consumer", "topic", "partition").agg(last)
           .select("consumer", "topic", "partition", F.col("l.until_offset").alias("position")))
    counted = count_below(log, pos, "position")
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end"))
    j = counted.join(ends, ["topic", "partition"], "left")
    return j.select("consumer", "topic", "partition", "position", "log_end",
                    F.greatest(F.coalesce(F.col("log_end"), F.lit(0)) - F.col("position"), F.lit(0)).alias("offset_lag"),
                    (F.col("total") - F.col("below")).alias("messages_behind"))


def range_counts(current: DataFrame, log: DataFrame) -> DataFrame:
    """Messages inside every recorded range, and offsets of the range that are absent."""
    rows = current.select("consumer", "batch_time_ms", "topic", "partition", "from_offset", "until_offset")
    j = count_below(log, rows, ["from_offset", "until_offset"])
    span = F.col("until_offset") - F.col("from_offset")
    msg = F.greatest(F.col("below_until_offset") - F.col("below_from_offset"), F.lit(0))
    return j.select("consumer", "batch_time_ms", "topic", "partition", span.alias("span"),
                    msg.alias("messages"), (span - msg).alias("absent"))


def replay_coverage(current: DataFrame, log: DataFrame) -> DataFrame:
    """For every recorded row: messages before its start, replayed from it, and total, each counted on its own."""
    rows = current.select("consumer", "batch_time_ms", "topic", "partition", "from_offset")
    return count_below(log, rows, "from_offset", with_rest=True).select(
        "consumer", "batch_time_ms", "topic", "partition", F.col("below").alias("before"), F.col("rest").alias("replayed"), "total",
        (F.col("below") + F.col("rest") == F.col("total")).alias("covered"))


def snapshot_vs_active(log: DataFrame, interval_ms: int) -> DataFrame:
    """Per batch: messages a replay delivers from the full snapshot versus from
    active-only ranges, and how many partitions the active-only ledger drops."""
    snap = snapshot(log, interval_ms)
    act = active_ranges(log.select("topic", "partition", "offset", "timestamp"), interval_ms)
    starts = lambda ranges, full: ranges.select("batch_time_ms", "topic", "partition", "from_offset", F.lit(full).alias("full"))
    # Both kinds of start are counted in one pass over the log.
    counted = count_below(log, starts(snap, True).unionByName(starts(act, False)), "from_offset")
    rows = F.col("total") - F.col("below")
    return counted.groupBy("batch_time_ms").agg(
        F.sum(F.when(F.col("full"), rows).otherwise(0)).alias("full_rows"),
        F.sum(F.when(F.col("full"), 0).otherwise(rows)).alias("active_rows"),
        (F.count_if("full") - F.count_if(~F.col("full"))).alias("dropped_partitions"))


def chain_break_messages(current: DataFrame, log: DataFrame) -> DataFrame:
    """For every gap or overlap between consecutive recorded ranges, the stored
    messages inside it: never delivered (gap) or delivered twice (overlap)."""
    breaks = (audit_chain(current)
              .withColumn("_lo", F.least("prev_until", "from_offset"))
              .withColumn("_hi", F.greatest("prev_until", "from_offset")))
    counted = count_below(log, breaks, ["_lo", "_hi"])
    return counted.select("consumer", "topic", "partition", "batch_time_ms", "kind", "missed",
                          (F.col("below__hi") - F.col("below__lo")).alias("messages"))


def chain_break_rows(current: DataFrame, log: DataFrame) -> DataFrame:
    """The stored messages inside every gap between consecutive recorded
    ranges: the messages a consumer never delivered, bytes unchanged.

    Each gap is cut into the offset chunks it spans and joined to the messages
    on (topic, partition, chunk), then filtered to the gap, so a long gap in a
    hot partition spreads over many tasks and no gap is paired with a whole
    partition.
    """
    gaps = audit_chain(current).where(F.col("kind") == "gap").select(
        "consumer", "batch_time_ms", "topic", "partition", F.col("prev_until").alias("_lo"),
        F.col("from_offset").alias("_hi"))
    spans = gaps.withColumn("_c", F.explode(F.sequence(chunk_of(F.col("_lo")), chunk_of(F.col("_hi") - 1))))
    msgs = chunked_messages(log, "timestamp", "key", "value")
    j = msgs.join(spans, ["topic", "partition", "_c"])
    return (j.where((F.col("offset") >= F.col("_lo")) & (F.col("offset") < F.col("_hi")))
            .select("consumer", "batch_time_ms", "topic", "partition", "offset", "timestamp", "key", "value"))


# Stands beyond any offset, closing the last segment of a sweep.
OFFSET_CEILING = 1 << 62


def delivery_counts(current: DataFrame, log: DataFrame) -> DataFrame:
    """Per consumer and partition: stored messages its recorded ranges
    delivered never, exactly once, or more than once.

    A sweep over the range ends (+1 at each from_offset, -1 at each
    until_offset) splits the offset line into segments of constant coverage;
    the messages of each segment are counted below its two ends with the
    chunked counter. Only ledger-sized rows are ordered; no message is paired
    with a range.
    """
    key = ["consumer", "topic", "partition"]
    rng = current.where(F.col("from_offset") < F.col("until_offset"))
    marks = (rng.select(*key, F.col("from_offset").alias("o"), F.lit(1).alias("d"))
             .unionByName(rng.select(*key, F.col("until_offset").alias("o"), F.lit(-1).alias("d"))))
    pairs = current.select(*key).distinct()
    edges = (pairs.select(*key, F.lit(0).cast("bigint").alias("o"), F.lit(0).alias("d"))
             .unionByName(pairs.select(*key, F.lit(OFFSET_CEILING).cast("bigint").alias("o"), F.lit(0).alias("d"))))
    points = marks.unionByName(edges).groupBy(*key, "o").agg(F.sum("d").alias("d"))
    w = Window.partitionBy(*key).orderBy("o")
    segs = (points.withColumn("cov", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("o_end", F.lead("o").over(w)).where(F.col("o_end").isNotNull()))
    counted = count_below(log, segs.select(*key, "o", "o_end", "cov"), ["o", "o_end"])
    n = F.col("below_o_end") - F.col("below_o")
    return (counted.groupBy(*key)
            .agg(F.sum(F.when(F.col("cov") == 0, n).otherwise(0)).alias("never"),
                 F.sum(F.when(F.col("cov") == 1, n).otherwise(0)).alias("once"),
                 F.sum(F.when(F.col("cov") > 1, n).otherwise(0)).alias("repeated")))
