"""Jobs over the stored offset ledger: resolution, lookups, packing, audits."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.starts import start_kind, start_time_ms
from tidemark.operators import ledger as L
from tidemark.operators.log import partition_starts
from tidemark.plans.params import CONSUMER, CURRENT_LEDGER_SQL, MIDDLE_BATCH_SQL, middle_batch
from tidemark.sources import tables

CUR = CURRENT_LEDGER_SQL


def _current(spark, folder):
    return L.current_ledger(tables.offset_ledger(spark, folder))


def ledger_current(spark: SparkSession, folder: str) -> DataFrame:
    """One entry per consumer, batch, topic and partition; the newest write wins."""
    return _current(spark, folder)


LEDGER_CURRENT_SQL = f"""
SELECT c.consumer, c.batch_time_ms, c.topic, c."partition", c.from_offset, c.until_offset, c.written_at, w.writes
FROM {CUR} c JOIN (SELECT consumer, batch_time_ms, topic, "partition", count(DISTINCT written_at) AS writes
                   FROM offset_ledger GROUP BY ALL) w
  ON c.consumer = w.consumer AND c.batch_time_ms = w.batch_time_ms AND c.topic = w.topic AND c."partition" = w."partition"
"""


def ledger_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ranges for every (consumer, batch time) that restart requests name."""
    pairs = L.requested_pairs(tables.restart_requests(spark, folder))
    return L.lookup(_current(spark, folder), pairs).select(
        "consumer", "batch_time_ms", "topic", "partition", "from_offset", "until_offset")


REQUESTED_RANGES_SQL = f"""
WITH req AS (SELECT DISTINCT consumer, TRY_CAST(start AS BIGINT) AS batch_time_ms FROM restart_requests
             WHERE regexp_full_match(start, '[0-9]+'))
SELECT c.consumer, c.batch_time_ms, c.topic, c."partition", c.from_offset, c.until_offset
FROM {CUR} c JOIN req r ON c.consumer = r.consumer AND c.batch_time_ms = r.batch_time_ms
"""


def restart_point_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each restart request's start is usable, and why not."""
    req = tables.restart_requests(spark, folder)
    known = (tables.offset_ledger(spark, folder).select("consumer", "batch_time_ms").distinct()
             .withColumn("_known", F.lit(True)))
    r = (req.select("request_id", "consumer", "start", start_kind(F.col("start")).alias("_kind"),
                    start_time_ms(F.col("start")).alias("batch_time_ms"))
         .join(known, ["consumer", "batch_time_ms"], "left"))
    valid = (F.col("_kind") == "beginning") | ((F.col("_kind") == "time") & F.col("_known").isNotNull())
    reason = (F.when(valid, F.lit(None).cast("string"))
              .when(F.col("_kind") == "time", F.lit("unknown_batch"))
              .otherwise(F.col("_kind")))
    return r.select("request_id", "consumer", "start", valid.alias("valid"), reason.alias("reason"))


RESTART_POINT_VALIDITY_SQL = """
SELECT request_id, consumer, start,
  (start = 'beginning' OR (regexp_full_match(start, '[0-9]+') AND EXISTS (
     SELECT 1 FROM offset_ledger l WHERE l.consumer = r.consumer AND l.batch_time_ms = TRY_CAST(r.start AS BIGINT))))
  IS TRUE AS valid,
  CASE WHEN start IS NULL OR start = '' THEN 'missing'
       WHEN start = 'beginning' THEN NULL
       WHEN NOT regexp_full_match(start, '[0-9]+') THEN 'not_a_time'
       WHEN EXISTS (SELECT 1 FROM offset_ledger l WHERE l.consumer = r.consumer
                    AND l.batch_time_ms = TRY_CAST(r.start AS BIGINT)) THEN NULL
       ELSE 'unknown_batch' END AS reason
FROM restart_requests r
"""


def start_positions(spark: SparkSession, folder: str, consumer: str = CONSUMER, batch_time_ms=None) -> DataFrame:
    """Where a replay of (consumer, batch) starts in every stored partition:
    its from_offset, so the batch is read again. Raises for an unknown batch."""
    ledger = tables.offset_ledger(spark, folder)
    t = middle_batch(ledger, consumer) if batch_time_ms is None else batch_time_ms
    rows = L.require_batch(L.current_ledger(ledger), consumer, t)
    return rows.select("topic", "partition", F.col("from_offset").alias("start_offset"))


BATCH_START_POSITIONS_SQL = f"""
SELECT topic, "partition", from_offset AS start_offset FROM {CUR} c
WHERE consumer = '{CONSUMER}' AND batch_time_ms = {MIDDLE_BATCH_SQL.format(consumer=CONSUMER)}
"""


def ledger_inspect(spark: SparkSession, folder: str) -> DataFrame:
    """Range count, idle ranges, span and third range of every recorded batch."""
    return L.inspect_batches(_current(spark, folder))


ORDERED_RANGES_SQL = f"""(SELECT *, row_number() OVER (PARTITION BY consumer, batch_time_ms ORDER BY topic, "partition") - 1 AS idx
   FROM {CUR} c)"""

BATCH_INSPECTION_SQL = f"""
SELECT consumer, batch_time_ms, count(*) AS ranges, count(*) FILTER (WHERE from_offset = until_offset) AS idle_ranges,
  sum(until_offset - from_offset) AS span,
  max(topic) FILTER (WHERE idx = 2) AS third_topic, max("partition") FILTER (WHERE idx = 2) AS third_partition,
  max(from_offset) FILTER (WHERE idx = 2) AS third_from, max(until_offset) FILTER (WHERE idx = 2) AS third_until
FROM {ORDERED_RANGES_SQL} r GROUP BY consumer, batch_time_ms
"""


def ranges_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Each recorded batch's ranges as one ordered list, as one ledger cell held them."""
    return L.pack_ranges(_current(spark, folder))


PACKED_RANGES_SQL = f"""
SELECT consumer, batch_time_ms,
  list({{'topic': topic, 'partition': "partition", 'from_offset': from_offset, 'until_offset': until_offset}}
       ORDER BY topic, "partition") AS ranges
FROM {CUR} c GROUP BY consumer, batch_time_ms
"""


def ranges_unpack(spark: SparkSession, folder: str) -> DataFrame:
    """Packed lists back to one row per range with its index in the list."""
    return L.unpack_ranges(L.pack_ranges(_current(spark, folder)))


UNPACKED_RANGES_SQL = f"""
SELECT consumer, batch_time_ms, idx, topic, "partition", from_offset, until_offset FROM {ORDERED_RANGES_SQL} r
"""


def positions_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded batch's start positions as starting-offsets JSON."""
    return L.positions_json(_current(spark, folder))


POSITIONS_JSON_SQL = f"""
WITH t AS (SELECT consumer, batch_time_ms, topic, json_group_object(CAST("partition" AS VARCHAR), from_offset) AS m
           FROM {CUR} c GROUP BY ALL)
SELECT consumer, batch_time_ms, CAST(json_group_object(topic, m) AS VARCHAR) AS positions FROM t GROUP BY ALL
"""


def nth_range(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The n-th (zero-based, default the third) stored range of every batch."""
    return L.nth_range(L.pack_ranges(_current(spark, folder)), n)


THIRD_RANGE_SQL = f"""
WITH r AS {ORDERED_RANGES_SQL}
SELECT b.consumer, b.batch_time_ms, r.topic, r."partition", r.from_offset, r.until_offset
FROM (SELECT DISTINCT consumer, batch_time_ms FROM r) b
LEFT JOIN r ON r.consumer = b.consumer AND r.batch_time_ms = b.batch_time_ms AND r.idx = 2
"""


def ledger_batch_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each consumer's recorded batches, the key as a timestamp and back."""
    return L.batch_times(tables.offset_ledger(spark, folder))


BATCH_TIMES_SQL = """
SELECT consumer, batch_time_ms, timezone('UTC', epoch_ms(batch_time_ms)) AS batch_end, batch_time_ms AS back_ms,
  count(DISTINCT (topic, "partition")) AS partitions
FROM offset_ledger GROUP BY consumer, batch_time_ms
"""


def group_resume_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer and partition: the end of the last range it recorded."""
    return L.resume_positions(_current(spark, folder))


RESUME_POSITIONS_SQL = f"""
SELECT consumer, topic, "partition", max(batch_time_ms) AS last_batch_ms, arg_max(until_offset, batch_time_ms) AS position
FROM {CUR} c GROUP BY consumer, topic, "partition"
"""


def ledger_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps and overlaps between consecutive recorded ranges of a partition."""
    return L.audit_chain(_current(spark, folder))


CHAIN_BREAKS_SQL = f"""
WITH p AS (SELECT *, lag(batch_time_ms) OVER w AS prev_batch_ms, lag(until_offset) OVER w AS prev_until
           FROM {CUR} c WINDOW w AS (PARTITION BY consumer, topic, "partition" ORDER BY batch_time_ms))
SELECT consumer, topic, "partition", batch_time_ms, prev_batch_ms, prev_until, from_offset,
  CASE WHEN from_offset > prev_until THEN 'gap' ELSE 'overlap' END AS kind, from_offset - prev_until AS missed
FROM p WHERE prev_until IS NOT NULL AND from_offset <> prev_until
"""


def ledger_reader(spark: SparkSession, folder: str, consumer: str = CONSUMER, batch_time_ms=None) -> DataFrame:
    """Stored ranges of one recorded batch with their rank; raises when never recorded."""
    ledger = tables.offset_ledger(spark, folder)
    t = middle_batch(ledger, consumer) if batch_time_ms is None else batch_time_ms
    rows = L.ranges_in_order(L.require_batch(L.current_ledger(ledger), consumer, t))
    return rows.select("topic", "partition", "from_offset", "until_offset", F.col("idx").alias("position"))


BATCH_RANGES_SQL = f"""
SELECT topic, "partition", from_offset, until_offset, idx AS position FROM {ORDERED_RANGES_SQL} r
WHERE consumer = '{CONSUMER}' AND batch_time_ms = {MIDDLE_BATCH_SQL.format(consumer=CONSUMER)}
"""


def ledger_fill_idle(spark: SparkSession, folder: str, consumer: str = "legacy-direct") -> DataFrame:
    """An active-only ledger completed with empty ranges for idle partitions."""
    parts = partition_starts(tables.topic_log(spark, folder))
    return L.fill_idle(_current(spark, folder), parts, consumer)


FILLED_LEDGER_SQL = f"""
WITH cur AS (SELECT * FROM {CUR} c WHERE consumer = 'legacy-direct'),
b AS (SELECT DISTINCT batch_time_ms FROM cur),
parts AS (SELECT topic, "partition", min("offset") AS first_offset FROM topic_log
          WHERE topic IN (SELECT topic FROM cur) GROUP BY ALL),
g AS (SELECT b.batch_time_ms, p.topic, p."partition", p.first_offset FROM b CROSS JOIN parts p)
SELECT g.batch_time_ms, g.topic, g."partition",
  COALESCE(c.from_offset, (SELECT c2.until_offset FROM cur c2 WHERE c2.topic = g.topic AND c2."partition" = g."partition"
            AND c2.batch_time_ms < g.batch_time_ms ORDER BY c2.batch_time_ms DESC LIMIT 1), g.first_offset) AS from_offset,
  COALESCE(c.until_offset, (SELECT c2.until_offset FROM cur c2 WHERE c2.topic = g.topic AND c2."partition" = g."partition"
            AND c2.batch_time_ms < g.batch_time_ms ORDER BY c2.batch_time_ms DESC LIMIT 1), g.first_offset) AS until_offset,
  c.from_offset IS NULL AS filled
FROM g LEFT JOIN cur c ON c.batch_time_ms = g.batch_time_ms AND c.topic = g.topic AND c."partition" = g."partition"
"""


def ledger_write_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer and batch: how long after the batch end its entry was first
    and last written, and how many distinct writes (retries) it took."""
    ledger = tables.offset_ledger(spark, folder)
    per_write = ledger.select("consumer", "batch_time_ms", "written_at").distinct()
    return (per_write.groupBy("consumer", "batch_time_ms")
            .agg(F.min("written_at").alias("first_written"), F.max("written_at").alias("last_written"),
                 F.count("*").alias("writes"))
            .select("consumer", "batch_time_ms", "first_written", "last_written",
                    (F.unix_millis("first_written") - F.col("batch_time_ms")).alias("delay_ms"), "writes"))


WRITE_LATENCY_SQL = """
SELECT consumer, batch_time_ms, min(written_at) AS first_written, max(written_at) AS last_written,
  epoch_ms(min(written_at)) - batch_time_ms AS delay_ms, count(DISTINCT written_at) AS writes
FROM offset_ledger GROUP BY consumer, batch_time_ms
"""
