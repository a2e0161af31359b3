"""Jobs around restarts: what a live reader needs, ingests that resume, and what an archive may forget."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.starts import BEGINNING, clean_topics, start_time_ms, topic_tokens
from tidemark.operators import ledger as L
from tidemark.operators.log import messages, of_topics, snapshot
from tidemark.operators.retention import broken_batches, first_kept
from tidemark.plans.params import CURRENT_LEDGER_SQL, INTERVAL_MS, MESSAGES_SQL, MID_MONTH_MS, TOPICS, batch_sql
from tidemark.schemas import POSITION
from tidemark.sinks import ledger_table
from tidemark.sinks.storage import job_folder
from tidemark.sources import tables
from tidemark.streaming.jobs import decoded, overwrite_batch


def live_replay_start(spark: SparkSession, folder: str) -> DataFrame:
    """For every restart request what to hand to a reader of the live log.

    A start at the beginning follows topics. A recorded batch assigns exactly
    its stored partitions with their positions, so a partition added later is
    not read. Other requests have no mode.
    """
    requests = tables.restart_requests(spark, folder).select(
        "request_id", "consumer", "topics", "start", start_time_ms(F.col("start")).alias("batch_time_ms"))
    batch = ["consumer", "batch_time_ms"]
    asked = requests.where("batch_time_ms IS NOT NULL").select(*batch).distinct()
    stored = L.current_ledger(tables.offset_ledger(spark, folder)).join(asked, batch, "left_semi")
    recorded = L.assigned_json(stored).join(L.positions_json(stored), batch)
    from_start = F.col("start") == BEGINNING
    return requests.join(recorded, batch, "left").select(
        "request_id",
        F.when(from_start, "topics").when(F.col("assigned").isNotNull(), "partitions").alias("mode"),
        F.when(from_start, topic_tokens(F.col("topics"))).alias("topics"), "assigned", "positions")


LIVE_READER_STARTS_SQL = f"""
WITH p AS (SELECT consumer, batch_time_ms, topic, list("partition" ORDER BY "partition") AS parts,
             map(list("partition"::VARCHAR ORDER BY "partition"), list(from_offset ORDER BY "partition")) AS starts
           FROM {CURRENT_LEDGER_SQL} GROUP BY ALL),
b AS (SELECT consumer, batch_time_ms, to_json(map(list(topic ORDER BY topic), list(parts ORDER BY topic))) AS assigned,
        to_json(map(list(topic ORDER BY topic), list(starts ORDER BY topic))) AS positions FROM p GROUP BY ALL)
SELECT request_id, CASE WHEN start = 'beginning' THEN 'topics' WHEN assigned IS NOT NULL THEN 'partitions' END AS mode,
  CASE WHEN start = 'beginning' THEN
    (SELECT COALESCE(list(t ORDER BY i), []) FROM (
       SELECT t, min(i) AS i FROM (SELECT unnest(string_split(COALESCE(topics, ''), ',')) AS t,
                                     generate_subscripts(string_split(COALESCE(topics, ''), ','), 1) AS i)
       WHERE t <> '' GROUP BY t)) END AS topics,
  assigned::VARCHAR AS assigned, positions::VARCHAR AS positions
FROM restart_requests r LEFT JOIN b ON b.consumer = r.consumer
  AND regexp_full_match(r.start, '[0-9]+') AND b.batch_time_ms = TRY_CAST(r.start AS BIGINT)
"""


def deliver(log: DataFrame, consumer: str, ledger_path: str, sink_path: str, interval_ms: int,
            until_ms: int | None = None) -> None:
    """Deliver a log's batches up to ``until_ms``, from where the consumer's ledger says that it goes on.

    The ranges are recorded first and marked as finished after their data is
    stored. So a run that stopped between the two begins again at its first
    batch, and a complete one leads to its last batch being read again. A
    run's messages are one part of the sink, named by its first batch, so a
    repeated run replaces what it wrote before.
    """
    spark = log.sparkSession
    due = F.col("batch_time_ms") >= (ledger_table.restart_batch(spark, ledger_path, consumer) or 0)
    if until_ms is not None:
        due &= F.col("batch_time_ms") <= until_ms
    ledger_table.write_batches(ledger_table.snapshot_entries(snapshot(log, interval_ms).where(due), consumer), ledger_path)
    recorded = ledger_table.read_consumer(spark, ledger_path, consumer).where(due)
    first = recorded.agg(F.min("batch_time_ms")).first()[0]
    if first is None:
        return
    ends = recorded.groupBy("topic", "partition").agg(F.min("from_offset").alias("_from"), F.max("until_offset").alias("_until"))
    rows = log.join(ends, ["topic", "partition"]).where("offset >= _from AND offset < _until")
    rows = decoded(messages(rows, "timestamp", "key", "value"))
    overwrite_batch(rows.withColumn("from_batch_ms", F.lit(first).cast("bigint")), sink_path, "from_batch_ms")
    ledger_table.finish_batches(recorded, ledger_path)


def ledgered_ingest_resume(spark: SparkSession, folder: str, consumer: str = "resumed-ingest", topics=TOPICS,
                           interval_ms: int = INTERVAL_MS, stop_ms: int = MID_MONTH_MS, base: str | None = None) -> DataFrame:
    """An ingest that stops after a batch and starts again with nothing but its consumer's name.

    Returns how often each message was delivered: twice in the batch where it
    stopped, else once. ``base`` names the folder of ledger and sink, to go on
    with those of an earlier call; without it they are new.
    """
    base = base or job_folder(spark, "resumed-ingest")
    log = of_topics(tables.topic_log(spark, folder), clean_topics(topics))
    deliver(log, consumer, base + "/ledger", base + "/sink", interval_ms, stop_ms)
    deliver(log, consumer, base + "/ledger", base + "/sink", interval_ms)
    sink = spark.read.schema("topic string, partition int, offset bigint, from_batch_ms bigint").parquet(base + "/sink")
    return sink.groupBy(*POSITION).agg(F.count("*").cast("int").alias("deliveries"))


DELIVERIES_SQL = f"""
WITH m AS (SELECT topic, "partition", "offset", {batch_sql(INTERVAL_MS)} AS b FROM {MESSAGES_SQL}
           WHERE topic IN ({", ".join(repr(t) for t in TOPICS)})),
r AS (SELECT topic, "partition",
        COALESCE(max("offset") FILTER (WHERE b < {MID_MONTH_MS}) + 1, min("offset")) AS lo,
        COALESCE(max("offset") FILTER (WHERE b <= {MID_MONTH_MS}) + 1, min("offset")) AS hi FROM m GROUP BY ALL)
SELECT topic, "partition", "offset", CASE WHEN "offset" >= lo AND "offset" < hi THEN 2 ELSE 1 END AS deliveries
FROM m JOIN r USING (topic, "partition")
"""


def archive_retention_trim(spark: SparkSession, folder: str, keep_from_ms: int = MID_MONTH_MS) -> DataFrame:
    """Trim the archived log to what is new or needed for a restart, and count per partition what goes and stays.

    The trimmed log is a new table, so a failure leaves the old one whole.
    Recorded batches that no longer replay in full are listed beside it.
    """
    base = job_folder(spark, "trimmed-archive")
    log, current = tables.topic_log(spark, folder), L.current_ledger(tables.offset_ledger(spark, folder))
    # Written first: one row for each partition, whose known size lets Spark broadcast it where it is small.
    first_kept(log, current, keep_from_ms).write.parquet(base + "/first_kept")
    kept_from = spark.read.parquet(base + "/first_kept")
    partition = ["topic", "partition"]
    log.join(kept_from, partition).where("offset >= first_kept").select(*log.columns).write.parquet(base + "/log")
    broken_batches(log, current, kept_from).write.parquet(base + "/broken_batches")
    return (messages(log).join(kept_from, partition).groupBy(*partition, "first_kept")
            .agg(F.count_if(F.col("offset") < F.col("first_kept")).alias("deleted"),
                 F.count_if(F.col("offset") >= F.col("first_kept")).alias("kept")))


RETENTION_SQL = f"""
WITH need AS (SELECT topic, "partition", min(f) AS f FROM (
                SELECT consumer, topic, "partition", arg_max(from_offset, batch_time_ms) AS f
                FROM {CURRENT_LEDGER_SQL} GROUP BY ALL) GROUP BY ALL),
k AS (SELECT topic, "partition", COALESCE(min("offset") FILTER (WHERE epoch_ms("timestamp") >= {MID_MONTH_MS}),
        max("offset") + 1) AS f FROM topic_log GROUP BY ALL),
s AS (SELECT k.topic, k."partition", least(k.f, COALESCE(need.f, k.f)) AS first_kept FROM k
      LEFT JOIN need ON need.topic = k.topic AND need."partition" = k."partition")
SELECT topic, "partition", first_kept, count(*) FILTER (WHERE "offset" < first_kept) AS deleted,
  count(*) FILTER (WHERE "offset" >= first_kept) AS kept
FROM {MESSAGES_SQL} JOIN s USING (topic, "partition") GROUP BY ALL
"""
