"""Reading a stored message log from a chosen start.

Start modes mirror a log consumer's options: from each partition's first
retained offset (``beginning``), from each partition's end as of a time
(``latest``), or from the positions a recorded batch stored in the ledger
(replay). The ledger's positions are one row per partition. The lowest one of
each topic also becomes a filter that reaches the Parquet scan. In an archive
partitioned by offset range, it prunes whole folders.
"""

from pyspark.sql import DataFrame, functions as F

from tidemark.functions.starts import clean_topics, parse_start
from tidemark.operators.ledger import batch_entries, current_ledger
from tidemark.operators.log import messages, of_topics
from tidemark.schemas import OFFSET_RANGE, OFFSETS_PER_RANGE

LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def read_beginning(log: DataFrame, topics) -> DataFrame:
    """Every distinct message of the named topics, from the first retained offset."""
    return messages(of_topics(log, clean_topics(topics)), *LOG_COLUMNS).select(*LOG_COLUMNS)


def start_positions_as_of(log: DataFrame, start_time_ms: int) -> DataFrame:
    """Per partition: 1 + the largest offset with timestamp before ``start_time_ms``
    (epoch ms), or the partition's first offset when nothing arrived before it."""
    before = F.unix_millis(F.col("timestamp")) < F.lit(int(start_time_ms)).cast("bigint")
    return (log.groupBy("topic", "partition")
            .agg(F.max(F.when(before, F.col("offset"))).alias("_last"), F.min("offset").alias("_first"))
            .select("topic", "partition",
                    F.coalesce(F.col("_last") + 1, F.col("_first")).alias("start_offset")))


def from_positions(log: DataFrame, positions: DataFrame, pos_col: str, cols=LOG_COLUMNS,
                   required: bool = False) -> DataFrame:
    """Distinct messages of the positioned partitions at or above their position.

    Only partitions present in ``positions`` are read (an inner join). The
    plan is the same for any number of them. With ``required``, an empty
    position table raises ``LookupError``.
    """
    pos = positions.select("topic", "partition", F.col(pos_col).alias("_start"))
    # One row for each topic that the consumer reads.
    lowest = pos.where("topic IS NOT NULL AND _start IS NOT NULL").groupBy("topic").agg(F.min("_start").alias("start")).collect()
    if required and not lowest:
        raise LookupError("no start positions: the batch was never recorded")
    needed = F.lit(False)
    for topic, start in lowest:
        of_topic = (F.col("topic") == topic) & (F.col("offset") >= start)
        if OFFSET_RANGE in log.columns:
            of_topic &= F.col(OFFSET_RANGE) >= start // OFFSETS_PER_RANGE
        needed |= of_topic
    picked = log.where(needed).join(pos, ["topic", "partition"]).where(F.col("offset") >= F.col("_start"))
    return messages(picked, *cols)


def read_latest(log: DataFrame, topics, start_time_ms: int, cols=LOG_COLUMNS) -> DataFrame:
    """Messages arriving after ``start_time_ms``: each partition starts at its end
    as of that time, fixed once; late messages above that position are delivered."""
    rows = of_topics(log, clean_topics(topics))
    return from_positions(rows, start_positions_as_of(rows, start_time_ms), "start_offset", cols)


def batch_positions(ledger: DataFrame, consumer: str, batch_time_ms: int) -> DataFrame:
    """Current ledger rows of one recorded batch (empty when never recorded)."""
    return batch_entries(current_ledger(ledger), consumer, batch_time_ms)


def replay_from_batch(log: DataFrame, ledger: DataFrame, consumer: str, batch_time_ms: int,
                      cols=LOG_COLUMNS) -> DataFrame:
    """Re-read from a recorded batch: each stored partition restarts at its
    ``from_offset``, so the named batch is delivered again (at-least-once)."""
    return from_positions(log, batch_positions(ledger, consumer, batch_time_ms), "from_offset", cols, required=True)


def replay_after_batch(log: DataFrame, ledger: DataFrame, consumer: str, batch_time_ms: int,
                       cols=LOG_COLUMNS) -> DataFrame:
    """Resume after a batch known to have finished: restart at ``until_offset``."""
    return from_positions(log, batch_positions(ledger, consumer, batch_time_ms), "until_offset", cols, required=True)


def read_from_start(log: DataFrame, ledger: DataFrame, consumer: str, topics, start,
                    cols=LOG_COLUMNS) -> DataFrame:
    """One reader for both start modes.

    ``start`` is validated before anything is read: exactly ``beginning`` reads
    the listed topics from their first offsets; digits name a recorded batch of
    ``consumer`` whose partitions are replayed from ``from_offset`` (the topic
    list is then ignored). Anything else raises ``ValueError``.
    """
    mode, ms = parse_start(start)
    if mode == "beginning":
        return messages(of_topics(log, clean_topics(topics)), *cols)
    return replay_from_batch(log, ledger, consumer, ms, cols)
