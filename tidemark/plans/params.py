"""Default parameters of the named jobs, and how a default batch is chosen."""

from pyspark.sql import DataFrame, functions as F

# Batch interval of the log jobs: one hour, in ms.
INTERVAL_MS = 3_600_000
# Daily batches, used by the hot-key report.
DAY_MS = 86_400_000
# The consumer whose recorded batches the replay jobs use by default.
CONSUMER = "dock-status-ingest"
# The topics that consumer reads.
TOPICS = ["station_status", "bike_alerts"]
# 2026-03-16 00:00:00 UTC in epoch ms: start time of the tail jobs and batch of the derived replay.
MID_MONTH_MS = 1_773_619_200_000
# 2026-03-23 00:00:00 UTC in epoch ms: start of the week whose demand is forecast.
FORECAST_START_MS = 1_774_224_000_000
# Words the keyword filter looks for.
KEYWORDS = ["commute", "broken", "rain"]
# Run name of statuses loaded by the feed jobs.
RUN_NAME = "feed-v3"


def middle_batch(ledger: DataFrame, consumer: str) -> int:
    """The consumer's recorded batch closest at or below the middle of its
    recorded span: a batch that exists at any scale of the ledger.

    One job: the middle is a scalar subquery of the same plan.
    """
    mine = ledger.where(F.col("consumer") == F.lit(consumer)).select("batch_time_ms")
    mid = mine.agg(F.floor((F.min("batch_time_ms") + F.max("batch_time_ms")) / 2)).scalar()
    got = mine.where(F.col("batch_time_ms") <= mid).agg(F.max("batch_time_ms")).first()[0]
    if got is None:
        raise LookupError(f"consumer {consumer!r} has no recorded batches")
    return got


# The same choice in SQL, for the statements beside the jobs.
MIDDLE_BATCH_SQL = """(SELECT max(batch_time_ms) FROM offset_ledger
   WHERE consumer = '{consumer}' AND batch_time_ms <= (
     SELECT (min(batch_time_ms) + max(batch_time_ms)) // 2 FROM offset_ledger WHERE consumer = '{consumer}'))"""

# Current ledger in SQL: the latest write per key, ties to the larger range.
CURRENT_LEDGER_SQL = """(SELECT consumer, batch_time_ms, topic, "partition", from_offset, until_offset, written_at
   FROM offset_ledger
   QUALIFY row_number() OVER (PARTITION BY consumer, batch_time_ms, topic, "partition"
                              ORDER BY written_at DESC, from_offset DESC, until_offset DESC) = 1)"""

# Distinct messages in SQL: one row per (topic, partition, offset).
MESSAGES_SQL = """(SELECT * FROM topic_log
   QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1)"""


def batch_sql(interval_ms: int = INTERVAL_MS) -> str:
    """Batch end of a message in SQL."""
    return f"((epoch_ms(\"timestamp\") // {interval_ms}) + 1) * {interval_ms}"
