"""Jobs that read the log from a start: beginning, latest, recorded batches,
and the reconciliation of recorded ranges with the stored log."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.decode import decoded_message
from tidemark.functions.starts import topic_tokens
from tidemark.operators import ledger as L
from tidemark.operators import reports as R
from tidemark.operators.guards import broadcast_if_small
from tidemark.operators.log import batch_bounds, messages
from tidemark.operators.positions import count_below
from tidemark.plans.log_jobs import SNAPSHOT_SQL
from tidemark.plans.params import (CONSUMER, CURRENT_LEDGER_SQL, INTERVAL_MS, MESSAGES_SQL, MID_MONTH_MS,
                                   MIDDLE_BATCH_SQL, TOPICS, batch_sql, middle_batch)
from tidemark.sources import log as S
from tidemark.sources import tables

CUR = CURRENT_LEDGER_SQL
MSG = MESSAGES_SQL
MIDDLE = MIDDLE_BATCH_SQL.format(consumer=CONSUMER)
TOPIC_LIST_SQL = ", ".join(f"'{t}'" for t in TOPICS)


def read_beginning(spark: SparkSession, folder: str, topics=TOPICS) -> DataFrame:
    """Every message of the topics from each partition's first retained offset."""
    return S.read_beginning(tables.topic_log(spark, folder), topics)


FROM_BEGINNING_SQL = f"""
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM {MSG} m
WHERE topic IN ({TOPIC_LIST_SQL})
"""


def read_latest(spark: SparkSession, folder: str, topics=TOPICS, start_time_ms: int = MID_MONTH_MS) -> DataFrame:
    """Messages after each partition's end as of the start time."""
    return S.read_latest(tables.topic_log(spark, folder), topics, start_time_ms,
                         ["topic", "partition", "offset", "timestamp", "key", "value"])


FROM_LATEST_SQL = f"""
WITH pos AS (SELECT topic, "partition",
               COALESCE(max("offset") FILTER (WHERE epoch_ms("timestamp") < {MID_MONTH_MS}) + 1, min("offset")) AS s
             FROM topic_log WHERE topic IN ({TOPIC_LIST_SQL}) GROUP BY ALL)
SELECT m.topic, m."partition", m."offset", m."timestamp", m.key, m.value
FROM {MSG} m JOIN pos p ON p.topic = m.topic AND p."partition" = m."partition" WHERE m."offset" >= p.s
"""


def _batch(spark, folder, consumer, batch_time_ms):
    ledger = tables.offset_ledger(spark, folder)
    return ledger, (middle_batch(ledger, consumer) if batch_time_ms is None else batch_time_ms)


REPLAY_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def replay_from_batch(spark: SparkSession, folder: str, consumer: str = CONSUMER, batch_time_ms=None) -> DataFrame:
    """Re-read the positioned partitions from the batch's from_offset (it is read again)."""
    ledger, t = _batch(spark, folder, consumer, batch_time_ms)
    return S.replay_from_batch(tables.topic_log(spark, folder), ledger, consumer, t, REPLAY_COLUMNS)


def _replay_sql(pos_col: str) -> str:
    return f"""
WITH p AS (SELECT * FROM {CUR} c WHERE consumer = '{CONSUMER}' AND batch_time_ms = {MIDDLE})
SELECT m.topic, m."partition", m."offset", m."timestamp", m.key, m.value
FROM {MSG} m JOIN p ON p.topic = m.topic AND p."partition" = m."partition" WHERE m."offset" >= p.{pos_col}
"""


REPLAY_FROM_START_OF_BATCH_SQL = _replay_sql("from_offset")


def replay_after_batch(spark: SparkSession, folder: str, consumer: str = CONSUMER, batch_time_ms=None) -> DataFrame:
    """Resume the positioned partitions at the batch's until_offset."""
    ledger, t = _batch(spark, folder, consumer, batch_time_ms)
    return S.replay_after_batch(tables.topic_log(spark, folder), ledger, consumer, t, REPLAY_COLUMNS)


REPLAY_AFTER_END_OF_BATCH_SQL = _replay_sql("until_offset")


def read_start_mode(spark: SparkSession, folder: str, consumer: str = CONSUMER, topics=TOPICS,
                    start=None) -> DataFrame:
    """One reader whose start text picks 'beginning' or a recorded batch.

    Without a start, the consumer's middle recorded batch is replayed.
    """
    ledger = tables.offset_ledger(spark, folder)
    if start is None:
        start = str(middle_batch(ledger, consumer))
    return S.read_from_start(tables.topic_log(spark, folder), ledger, consumer, topics, start,
                             ["topic", "partition", "offset", "key", "value"])


START_MODE_REPLAY_SQL = f"""
WITH p AS (SELECT * FROM {CUR} c WHERE consumer = '{CONSUMER}' AND batch_time_ms = {MIDDLE})
SELECT m.topic, m."partition", m."offset", m.key, m.value
FROM {MSG} m JOIN p ON p.topic = m.topic AND p."partition" = m."partition" WHERE m."offset" >= p.from_offset
"""


def derived_replay_slice(spark: SparkSession, folder: str, interval_ms: int = INTERVAL_MS,
                         batch_time_ms: int = MID_MONTH_MS) -> DataFrame:
    """Replay the stored log from one batch of the snapshot ledger derived from it.

    A snapshot batch's from_offset is 1 + the largest offset among messages of
    earlier batches (the partition's first offset when there are none), which
    is the end as of ``batch_time_ms - interval_ms``. So the positions come
    from one aggregation over the log, without laying out the whole snapshot.
    Raises ``LookupError`` when the time is not a batch of the snapshot.
    """
    log = tables.topic_log(spark, folder)
    lo, hi = batch_bounds(log, interval_ms)
    t = int(batch_time_ms)
    if lo is None or t < lo or t > hi or t % interval_ms:
        raise LookupError(f"batch {batch_time_ms} is not a batch of the derived ledger")
    pos = S.start_positions_as_of(log, t - interval_ms)
    return S.from_positions(log, pos, "start_offset", ["topic", "partition", "offset", "key", "value"],
                            required=True).select(*decoded_message())


# Key and value come out as bytes here; the check decodes them.
DERIVED_REPLAY_RAW_SQL = f"""
WITH s AS ({SNAPSHOT_SQL}),
p AS (SELECT * FROM s WHERE batch_time_ms = {MID_MONTH_MS})
SELECT m.topic, m."partition", m."offset", m.key, m.value
FROM {MSG} m JOIN p ON p.topic = m.topic AND p."partition" = m."partition" WHERE m."offset" >= p.from_offset
"""


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each consumer's last recorded position trails the log end."""
    return R.consumer_lag(L.current_ledger(tables.offset_ledger(spark, folder)), tables.topic_log(spark, folder))


CONSUMER_LAG_SQL = f"""
WITH pos AS (SELECT consumer, topic, "partition", arg_max(until_offset, batch_time_ms) AS position
             FROM {CUR} c GROUP BY ALL),
m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM m GROUP BY ALL)
SELECT p.consumer, p.topic, p."partition", p.position, e.log_end,
  greatest(COALESCE(e.log_end, 0) - p.position, 0) AS offset_lag,
  (SELECT count(*) FROM m WHERE m.topic = p.topic AND m."partition" = p."partition" AND m."offset" >= p.position)
    AS messages_behind
FROM pos p LEFT JOIN ends e ON e.topic = p.topic AND e."partition" = p."partition"
"""


def ledger_range_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages inside every recorded range, and its absent offsets."""
    return R.range_counts(L.current_ledger(tables.offset_ledger(spark, folder)), tables.topic_log(spark, folder))


RANGE_MESSAGES_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log)
SELECT c.consumer, c.batch_time_ms, c.topic, c."partition", c.until_offset - c.from_offset AS span,
  count(m."offset") AS messages, c.until_offset - c.from_offset - count(m."offset") AS absent
FROM {CUR} c LEFT JOIN m ON m.topic = c.topic AND m."partition" = c."partition"
  AND m."offset" >= c.from_offset AND m."offset" < c.until_offset
GROUP BY c.consumer, c.batch_time_ms, c.topic, c."partition", c.from_offset, c.until_offset
"""


def ledger_gap_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored messages inside every gap (never delivered) or overlap (delivered
    twice) between a consumer's consecutive recorded ranges of a partition."""
    return R.chain_break_messages(L.current_ledger(tables.offset_ledger(spark, folder)),
                                  tables.topic_log(spark, folder))


GAP_MESSAGES_SQL = f"""
WITH p AS (SELECT *, lag(until_offset) OVER w AS prev_until
           FROM {CUR} c WINDOW w AS (PARTITION BY consumer, topic, "partition" ORDER BY batch_time_ms)),
b AS (SELECT consumer, topic, "partition", batch_time_ms, from_offset, prev_until,
        CASE WHEN from_offset > prev_until THEN 'gap' ELSE 'overlap' END AS kind, from_offset - prev_until AS missed
      FROM p WHERE prev_until IS NOT NULL AND from_offset <> prev_until),
m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log)
SELECT b.consumer, b.topic, b."partition", b.batch_time_ms, b.kind, b.missed, count(m."offset") AS messages
FROM b LEFT JOIN m ON m.topic = b.topic AND m."partition" = b."partition"
  AND m."offset" >= least(b.prev_until, b.from_offset) AND m."offset" < greatest(b.prev_until, b.from_offset)
GROUP BY ALL
"""


def replay_lost_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored messages inside every ledger gap, bytes unchanged, as the
    input of a targeted re-delivery of what a consumer skipped."""
    return R.chain_break_rows(L.current_ledger(tables.offset_ledger(spark, folder)),
                              tables.topic_log(spark, folder))


LOST_MESSAGES_SQL = f"""
WITH p AS (SELECT *, lag(until_offset) OVER w AS prev_until
           FROM {CUR} c WINDOW w AS (PARTITION BY consumer, topic, "partition" ORDER BY batch_time_ms)),
g AS (SELECT consumer, batch_time_ms, topic, "partition", prev_until, from_offset FROM p
      WHERE prev_until IS NOT NULL AND from_offset > prev_until)
SELECT g.consumer, g.batch_time_ms, m.topic, m."partition", m."offset", m."timestamp", m.key, m.value
FROM g JOIN {MSG} m ON m.topic = g.topic AND m."partition" = g."partition"
  AND m."offset" >= g.prev_until AND m."offset" < g.from_offset
"""


def consumer_delivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer and partition: stored messages its recorded ranges delivered
    never, exactly once, or more than once (replays and overlaps)."""
    return R.delivery_counts(L.current_ledger(tables.offset_ledger(spark, folder)),
                             tables.topic_log(spark, folder))


DELIVERY_COUNTS_SQL = f"""
WITH cur AS {CUR}, cp AS (SELECT DISTINCT consumer, topic, "partition" FROM cur),
m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
cov AS (SELECT cp.consumer, cp.topic, cp."partition", m."offset", count(c.from_offset) AS k
        FROM cp JOIN m ON m.topic = cp.topic AND m."partition" = cp."partition"
        LEFT JOIN cur c ON c.consumer = cp.consumer AND c.topic = cp.topic AND c."partition" = cp."partition"
          AND m."offset" >= c.from_offset AND m."offset" < c.until_offset
        GROUP BY ALL),
a AS (SELECT consumer, topic, "partition", count(*) FILTER (WHERE k = 0) AS never,
        count(*) FILTER (WHERE k = 1) AS once, count(*) FILTER (WHERE k > 1) AS repeated FROM cov GROUP BY ALL)
SELECT cp.consumer, cp.topic, cp."partition", COALESCE(a.never, 0) AS never, COALESCE(a.once, 0) AS once,
  COALESCE(a.repeated, 0) AS repeated
FROM cp LEFT JOIN a ON a.consumer = cp.consumer AND a.topic = cp.topic AND a."partition" = cp."partition"
"""


def replay_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """For every recorded row: messages before it plus the replay from it make the partition."""
    return R.replay_coverage(L.current_ledger(tables.offset_ledger(spark, folder)), tables.topic_log(spark, folder))


REPLAY_COVERAGE_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log)
SELECT c.consumer, c.batch_time_ms, c.topic, c."partition",
  count(m."offset") FILTER (WHERE m."offset" < c.from_offset) AS before,
  count(m."offset") FILTER (WHERE m."offset" >= c.from_offset) AS replayed,
  count(m."offset") AS total, true AS covered
FROM {CUR} c LEFT JOIN m ON m.topic = c.topic AND m."partition" = c."partition"
GROUP BY c.consumer, c.batch_time_ms, c.topic, c."partition"
"""


def replay_snapshot_vs_active(spark: SparkSession, folder: str, interval_ms: int = INTERVAL_MS) -> DataFrame:
    """Per batch: replay size from full snapshots versus active-only ranges."""
    return R.snapshot_vs_active(tables.topic_log(spark, folder), interval_ms)


SNAPSHOT_VS_ACTIVE_SQL = f"""
WITH s AS ({SNAPSHOT_SQL}),
m AS (SELECT topic, "partition", "offset", {batch_sql(INTERVAL_MS)} AS b FROM {MSG} x),
act AS (SELECT b AS batch_time_ms, topic, "partition", min("offset") AS from_offset FROM m GROUP BY ALL),
f AS (SELECT s.batch_time_ms, count(m."offset") AS full_rows, count(DISTINCT (s.topic, s."partition")) AS parts
      FROM s LEFT JOIN m ON m.topic = s.topic AND m."partition" = s."partition" AND m."offset" >= s.from_offset
      GROUP BY s.batch_time_ms),
a AS (SELECT a.batch_time_ms, count(m."offset") AS active_rows, count(DISTINCT (a.topic, a."partition")) AS parts
      FROM act a LEFT JOIN m ON m.topic = a.topic AND m."partition" = a."partition" AND m."offset" >= a.from_offset
      GROUP BY a.batch_time_ms)
SELECT f.batch_time_ms, f.full_rows, COALESCE(a.active_rows, 0) AS active_rows,
  f.parts - COALESCE(a.parts, 0) AS dropped_partitions
FROM f LEFT JOIN a ON a.batch_time_ms = f.batch_time_ms
"""


def restart_request_replay(spark: SparkSession, folder: str) -> DataFrame:
    """For every raw restart request: its kind and what the start would deliver.

    'beginning' requests are answered from per-topic totals (one row per
    topic), batch requests from the message counts above each requested
    batch's positions; no request is replayed one by one.
    """
    req = tables.restart_requests(spark, folder)
    current = L.current_ledger(tables.offset_ledger(spark, folder))
    msgs = messages(tables.topic_log(spark, folder))

    digits = F.col("start").rlike(r"^[0-9]+\z")
    r = req.select("request_id", "consumer", "topics", "start",
                   F.when(digits, F.col("start").try_cast("bigint")).alias("batch_time_ms"))
    pairs = r.where(F.col("batch_time_ms").isNotNull()).select("consumer", "batch_time_ms").distinct()
    wanted = L.lookup(current, pairs).select("consumer", "batch_time_ms", "topic", "partition", "from_offset")
    per_batch = (count_below(tables.topic_log(spark, folder), wanted, "from_offset")
                 .groupBy("consumer", "batch_time_ms")
                 .agg(F.count("*").alias("_bp"), F.sum(F.col("total") - F.col("below")).alias("_br")))

    per_topic = msgs.groupBy("topic").agg(F.count_distinct("partition").alias("_tp"), F.count("*").alias("_tr"))
    n_topics = per_topic.count()
    tokens = (r.where(F.col("start") == "beginning")
              .select("request_id", F.explode(topic_tokens(F.col("topics"))).alias("topic")))
    per_begin = (tokens.join(broadcast_if_small(per_topic, n_topics), "topic")
                 .groupBy("request_id").agg(F.sum("_tp").alias("_tp"), F.sum("_tr").alias("_tr")))

    j = (r.join(per_batch, ["consumer", "batch_time_ms"], "left")
         .join(per_begin, "request_id", "left"))
    kind = (F.when(F.col("start") == "beginning", F.lit("beginning"))
            .when(F.col("_bp").isNotNull(), F.lit("batch"))
            .when(digits, F.lit("unknown_batch"))
            .otherwise(F.lit("invalid")))
    j = j.withColumn("kind", kind)
    parts = (F.when(F.col("kind") == "beginning", F.coalesce("_tp", F.lit(0)))
             .when(F.col("kind") == "batch", F.col("_bp")))
    rows = (F.when(F.col("kind") == "beginning", F.coalesce("_tr", F.lit(0)))
            .when(F.col("kind") == "batch", F.col("_br")))
    return j.select("request_id", "kind", parts.cast("bigint").alias("partitions"),
                    rows.cast("bigint").alias("rows_delivered"))


REQUEST_REPLAY_SIZE_SQL = f"""
WITH cur AS {CUR}, m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
req AS (SELECT request_id, consumer, topics, start,
  CASE WHEN start = 'beginning' THEN 'beginning'
       WHEN regexp_full_match(start, '[0-9]+') AND EXISTS (SELECT 1 FROM cur c WHERE c.consumer = r.consumer
            AND c.batch_time_ms = TRY_CAST(r.start AS BIGINT)) THEN 'batch'
       WHEN regexp_full_match(start, '[0-9]+') THEN 'unknown_batch' ELSE 'invalid' END AS kind
  FROM restart_requests r),
tok AS (SELECT DISTINCT request_id, unnest(string_split(topics, ',')) AS topic FROM req WHERE kind = 'beginning'),
beg AS (SELECT t.request_id, count(DISTINCT (m.topic, m."partition")) AS partitions, count(m."offset") AS rows_delivered
        FROM tok t JOIN m ON m.topic = t.topic GROUP BY t.request_id),
bp AS (SELECT r.request_id, c.topic, c."partition", c.from_offset FROM req r
       JOIN cur c ON c.consumer = r.consumer AND c.batch_time_ms = TRY_CAST(r.start AS BIGINT) WHERE r.kind = 'batch'),
bat AS (SELECT b.request_id, count(DISTINCT (b.topic, b."partition")) AS partitions, count(m."offset") AS rows_delivered
        FROM bp b LEFT JOIN m ON m.topic = b.topic AND m."partition" = b."partition" AND m."offset" >= b.from_offset
        GROUP BY b.request_id)
SELECT r.request_id, r.kind,
  CASE r.kind WHEN 'beginning' THEN COALESCE(beg.partitions, 0) WHEN 'batch' THEN bat.partitions END AS partitions,
  CASE r.kind WHEN 'beginning' THEN COALESCE(beg.rows_delivered, 0) WHEN 'batch' THEN bat.rows_delivered END
    AS rows_delivered
FROM req r LEFT JOIN beg ON beg.request_id = r.request_id LEFT JOIN bat ON bat.request_id = r.request_id
"""


def topic_list_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's typed topic list, cleaned, with the names that match no topic."""
    req = tables.restart_requests(spark, folder)
    known = tables.topic_log(spark, folder).select("topic").distinct().withColumn("_ok", F.lit(True))
    n = known.count()
    toks = req.select("request_id", topic_tokens(F.col("topics")).alias("topic_list"))
    exploded = toks.select("request_id", F.posexplode("topic_list").alias("_i", "topic"))
    flagged = exploded.join(broadcast_if_small(known, n), "topic", "left").where(F.col("_ok").isNull())
    unknown = (flagged.groupBy("request_id")
               .agg(F.array_sort(F.collect_list(F.struct("_i", "topic"))).alias("_u")))
    return (toks.join(unknown, "request_id", "left")
            .select("request_id", "topic_list",
                    F.coalesce(F.transform("_u", lambda e: e["topic"]), F.array().cast("array<string>"))
                    .alias("unknown")))


TOPIC_LISTS_SQL = """
WITH known AS (SELECT DISTINCT topic FROM topic_log),
t AS (SELECT request_id, unnest(string_split(topics, ',')) AS tok,
             generate_subscripts(string_split(topics, ','), 1) AS i FROM restart_requests),
f AS (SELECT request_id, tok, min(i) AS i FROM t WHERE tok <> '' GROUP BY ALL),
l AS (SELECT request_id, list(tok ORDER BY i) AS topic_list,
             list(tok ORDER BY i) FILTER (WHERE tok NOT IN (SELECT topic FROM known)) AS unknown
      FROM f GROUP BY request_id)
SELECT r.request_id, COALESCE(l.topic_list, []::VARCHAR[]) AS topic_list, COALESCE(l.unknown, []::VARCHAR[]) AS unknown
FROM restart_requests r LEFT JOIN l ON l.request_id = r.request_id
"""
