"""Jobs over the stored message log: batches, ranges, snapshots and reports."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.decode import decoded_message
from tidemark.operators import log as G
from tidemark.operators import reports as R
from tidemark.plans.params import DAY_MS, INTERVAL_MS, MESSAGES_SQL, batch_sql
from tidemark.sources import tables

MSG = MESSAGES_SQL
I = INTERVAL_MS


def batch_assign(spark: SparkSession, folder: str, interval_ms: int = INTERVAL_MS) -> DataFrame:
    """Every message's fixed-interval batch, as epoch ms and as a timestamp."""
    return G.batch_assignment(tables.topic_log(spark, folder), interval_ms)


BATCH_OF_MESSAGE_SQL = f"""
SELECT topic, "partition", "offset", {batch_sql(I)} AS batch_time_ms,
  timezone('UTC', epoch_ms({batch_sql(I)})) AS batch_end
FROM {MSG} m
"""


def offset_ranges(spark: SparkSession, folder: str, interval_ms: int = INTERVAL_MS) -> DataFrame:
    """Offset range and record count per batch and partition that had messages."""
    return G.active_ranges(G.messages(tables.topic_log(spark, folder), "timestamp"), interval_ms).select(
        "batch_time_ms", "topic", "partition", "from_offset", "until_offset", "records")


ACTIVE_RANGES_SQL = f"""
SELECT {batch_sql(I)} AS batch_time_ms, topic, "partition", min("offset") AS from_offset,
  max("offset") + 1 AS until_offset, count(*) AS records
FROM {MSG} m GROUP BY ALL
"""


def offset_snapshot(spark: SparkSession, folder: str, interval_ms: int = INTERVAL_MS) -> DataFrame:
    """Full snapshot: every partition's range in every batch, idle ones included."""
    return G.snapshot(tables.topic_log(spark, folder), interval_ms)


def _snapshot_sql(interval_ms: int) -> str:
    return f"""
WITH m AS (SELECT topic, "partition", "offset", {batch_sql(interval_ms)} AS b FROM {MSG} x),
parts AS (SELECT topic, "partition", min("offset") AS first_offset FROM m GROUP BY ALL),
batches AS (SELECT unnest(range(min(b), max(b) + 1, {interval_ms})) AS batch_time_ms FROM m),
act AS (SELECT b, topic, "partition", max("offset") + 1 AS u, count(*) AS n FROM m GROUP BY ALL),
g AS (SELECT s.batch_time_ms, p.topic, p."partition", p.first_offset, a.u, COALESCE(a.n, 0) AS records
      FROM batches s CROSS JOIN parts p
      LEFT JOIN act a ON a.b = s.batch_time_ms AND a.topic = p.topic AND a."partition" = p."partition"),
s AS (SELECT *, COALESCE(max(u) OVER (PARTITION BY topic, "partition" ORDER BY batch_time_ms
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_offset) AS until_offset
      FROM g)
SELECT batch_time_ms, topic, "partition",
  COALESCE(lag(until_offset) OVER (PARTITION BY topic, "partition" ORDER BY batch_time_ms), first_offset) AS from_offset,
  until_offset, records
FROM s"""


SNAPSHOT_SQL = f"""
SELECT batch_time_ms, topic, "partition", from_offset, until_offset FROM ({_snapshot_sql(I)})
"""


def progress_report(spark: SparkSession, folder: str, interval_ms: int = INTERVAL_MS) -> DataFrame:
    """Snapshot ranges with records per partition and per batch, nothing stored."""
    return G.progress(tables.topic_log(spark, folder), interval_ms)


PROGRESS_SQL = f"""
SELECT batch_time_ms, topic, "partition", from_offset, until_offset, records,
  sum(records) OVER (PARTITION BY batch_time_ms) AS batch_records
FROM ({_snapshot_sql(I)})
"""


def batch_counts(spark: SparkSession, folder: str, interval_ms: int = INTERVAL_MS, topics=None) -> DataFrame:
    """Records per batch from the first to the last batch, 0 for empty batches."""
    return G.batch_counts(tables.topic_log(spark, folder), interval_ms, topics)


RECORDS_PER_BATCH_SQL = f"""
WITH m AS (SELECT {batch_sql(I)} AS b FROM {MSG} x),
batches AS (SELECT unnest(range(min(b), max(b) + 1, {I})) AS batch_time_ms FROM m)
SELECT s.batch_time_ms, count(m.b) AS records FROM batches s LEFT JOIN m ON m.b = s.batch_time_ms GROUP BY s.batch_time_ms
"""


def batch_preview(spark: SparkSession, folder: str, interval_ms: int = INTERVAL_MS, n: int = 10) -> DataFrame:
    """First ten messages of every batch by topic, partition and offset, decoded."""
    return G.preview(tables.topic_log(spark, folder), interval_ms, n)


# Key and value come out as bytes here; the check decodes them.
PREVIEW_RAW_SQL = f"""
SELECT batch_time_ms, rank, topic, "partition", "offset", key, value FROM (
  SELECT {batch_sql(I)} AS batch_time_ms, row_number() OVER (PARTITION BY {batch_sql(I)}
         ORDER BY topic, "partition", "offset") AS rank, topic, "partition", "offset", key, value
  FROM {MSG} m) WHERE rank <= 10
"""


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message's key and value as UTF-8 text, with its position."""
    return G.messages(tables.topic_log(spark, folder), "key", "value").select(*decoded_message())


MESSAGES_RAW_SQL = f"""SELECT topic, "partition", "offset", key, value FROM {MSG} m"""


def log_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Positions stored more than once and whether the copies agree."""
    return R.duplicate_positions(tables.topic_log(spark, folder))


DUPLICATE_POSITIONS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
  count(DISTINCT (key, value, "timestamp", "timestampType")) = 1 AS identical
FROM topic_log GROUP BY ALL HAVING count(*) > 1
"""


def log_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each partition's retained offsets: ends, count, missing and largest gap."""
    return R.offset_gaps(tables.topic_log(spark, folder))


OFFSET_GAPS_SQL = f"""
WITH d AS (SELECT topic, "partition", "offset",
                  "offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS gap
           FROM {MSG} m)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
  max("offset") - min("offset") + 1 - count(*) AS missing, COALESCE(max(gap), 0) AS largest_gap
FROM d GROUP BY ALL
"""


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages stamped earlier than some lower offset of their partition."""
    return R.late_messages(tables.topic_log(spark, folder))


LATE_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", prior_max, epoch_ms(prior_max) - epoch_ms("timestamp") AS lateness_ms
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM {MSG} m)
WHERE "timestamp" < prior_max
"""


def partition_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per partition, share of the topic, and the dominant key."""
    return R.partition_load(tables.topic_log(spark, folder))


# top_key comes out as bytes here; the check decodes it.
PARTITION_LOAD_RAW_SQL = f"""
WITH m AS {MSG},
k AS (SELECT topic, "partition", key, count(*) AS n FROM m WHERE key IS NOT NULL GROUP BY ALL),
top AS (SELECT topic, "partition", key, n FROM k
        QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, key) = 1),
p AS (SELECT topic, "partition", count(*) AS messages, count(*) FILTER (WHERE key IS NULL) AS null_keys FROM m GROUP BY ALL)
SELECT p.topic, p."partition", p.messages, p.messages / sum(p.messages) OVER (PARTITION BY p.topic) AS share,
  t.key AS top_key, t.n AS top_key_messages, p.null_keys
FROM p LEFT JOIN top t ON t.topic = p.topic AND t."partition" = p."partition"
"""


def heavy_keys_per_batch(spark: SparkSession, folder: str, min_share: float = 0.02) -> DataFrame:
    """Per daily batch, the keys holding at least 2% of its messages."""
    return R.heavy_keys(tables.topic_log(spark, folder), DAY_MS, min_share)


# key comes out as bytes here; the check decodes it.
HEAVY_KEYS_RAW_SQL = f"""
WITH m AS (SELECT {batch_sql(DAY_MS)} AS batch_time_ms, key FROM {MSG} x),
t AS (SELECT batch_time_ms, count(*) AS total FROM m GROUP BY ALL)
SELECT k.batch_time_ms, k.key, k.messages, k.messages / t.total AS share
FROM (SELECT batch_time_ms, key, count(*) AS messages FROM m WHERE key IS NOT NULL GROUP BY ALL) k
JOIN t ON t.batch_time_ms = k.batch_time_ms WHERE k.messages / t.total >= 0.02
"""


def approx_distinct_keys_per_batch(spark: SparkSession, folder: str, interval_ms: int = INTERVAL_MS) -> DataFrame:
    """Per batch and topic: exact messages and estimated distinct keys."""
    return R.distinct_keys(tables.topic_log(spark, folder), interval_ms)


EXACT_DISTINCT_KEYS_SQL = f"""
SELECT {batch_sql(I)} AS batch_time_ms, topic, count(*) AS messages, count(DISTINCT key) AS distinct_keys
FROM {MSG} m GROUP BY ALL
"""
