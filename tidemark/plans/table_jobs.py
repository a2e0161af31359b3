"""Jobs that write tables: the ledger, the clean log archive, the status table.

Each run writes under a new folder inside the session's shared checkpoint
folder and returns the written table read back.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions.statuses import created_at_utc
from tidemark.operators import feed as D
from tidemark.operators.ledger import current_ledger
from tidemark.operators.log import snapshot
from tidemark.plans.feed_jobs import STATUS_ROWS_SQL
from tidemark.plans.log_jobs import SNAPSHOT_SQL
from tidemark.plans.params import CONSUMER, CURRENT_LEDGER_SQL, INTERVAL_MS, RUN_NAME
from tidemark.sinks import ledger_table, log_table, status_table, versions
from tidemark.sinks.storage import job_folder
from tidemark.sources import tables

CUR = CURRENT_LEDGER_SQL


def ledger_write(spark: SparkSession, folder: str, consumer: str = CONSUMER,
                 interval_ms: int = INTERVAL_MS) -> DataFrame:
    """Store a consumer's snapshot of the log in the ledger table.

    The table starts as the current stored ledger; the new snapshot's batches
    then replace their own (consumer, batch) partitions. Writing the same
    snapshot twice leaves the same table.
    """
    path = job_folder(spark, "ledger") + "/ledger"
    ledger_table.write_batches(current_ledger(tables.offset_ledger(spark, folder)).drop("writes"), path)
    entries = ledger_table.snapshot_entries(snapshot(tables.topic_log(spark, folder), interval_ms), consumer)
    ledger_table.write_batches(with_other_entries(entries, current_ledger(tables.offset_ledger(spark, folder))), path)
    return ledger_table.read(spark, path).drop("written_at")


def with_other_entries(entries: DataFrame, current: DataFrame) -> DataFrame:
    """``entries`` and the current rows of their batches for partitions they lack, as a batch is replaced as a whole."""
    batch = ["consumer", "batch_time_ms"]
    others = (current.join(entries.select(*batch).distinct(), batch, "left_semi")
              .join(entries, [*batch, "topic", "partition"], "left_anti"))
    return entries.withColumn("written_at", F.current_timestamp()).unionByName(others.drop("writes"))


def log_archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored log with its declared schema into a clean table by topic.

    Invalid rows and positions whose copies disagree go to a quarantine table
    with a reason; a rerun overwrites both tables.
    """
    base = job_folder(spark, "log-archive")
    raw = log_table.read_declared(spark, f"{folder.rstrip('/')}/topic_log.parquet")
    clean, rejected = log_table.split_clean(raw)
    log_table.write_archive(clean, base + "/log")
    log_table.write_quarantine(rejected, base + "/quarantine")
    return log_table.read_declared(spark, base + "/log").select(*log_table.LOG_COLUMNS)


CLEAN_LOG_SQL = """
WITH v AS (SELECT DISTINCT * FROM topic_log
           WHERE topic IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL AND "timestamp" IS NOT NULL
             AND "partition" >= 0 AND "offset" >= 0 AND "timestampType" IN (0, 1))
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM v
QUALIFY count(*) OVER (PARTITION BY topic, "partition", "offset") = 1
"""


def feed_to_status_table(spark: SparkSession, folder: str, run_name: str = RUN_NAME) -> DataFrame:
    """Load every landed file into the status table as its own batch.

    The table starts as the stored status archive. Lines that yield no status
    row are written to a quarantine table with their line id and reason.
    """
    base = job_folder(spark, "status-load")
    table = base + "/status"
    status_table.create(tables.status_archive(spark, folder), table)
    lines = tables.feed_lines(spark, folder)
    load_landed_lines(lines, table, run_name, base + "/quarantine")
    return status_table.read(spark, table)


def load_landed_lines(lines: DataFrame, table: str, run_name: str, quarantine_path: str) -> None:
    """Write the status rows of landed lines, one batch per landed file, each replacing its earlier rows."""
    rows = (D.status_rows(lines, keep=("file_name",))
            .withColumn("run_name", F.lit(run_name))
            .withColumn("batch_id", status_table.batch_id_of_file(F.col("file_name"))))
    status_table.replace_batches(rows, table)
    (D.quarantine(lines).where("reason <> 'type_mismatch'").select("line_id", "file_name", "reason")
     .write.mode("overwrite").parquet(quarantine_path))


def status_upsert_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Merge feed statuses into the status table by id, latest fetch winning.

    The merged rows replace the table in one step; a rerun gives the same table.
    """
    table = job_folder(spark, "status-upsert") + "/status"
    versions.publish(tables.status_archive(spark, folder), table)
    versions.publish(upsert_by_id(tables.feed_lines(spark, folder), versions.read(spark, table)), table)
    return versions.read(spark, table)


def upsert_by_id(lines: DataFrame, archive: DataFrame) -> DataFrame:
    fields = ["createdAt", "user", "text", "retweetCount", "id"]
    feed = D.latest_by_id(lines).select(*fields, F.lit("feed").alias("origin"))
    with_id = archive.where(F.col("id").isNotNull())
    # Largest retweetCount first (nulls last), then smallest batch_id, then run_name.
    rank = F.struct(F.col("retweetCount").isNull().alias("a"), (-F.col("retweetCount")).alias("b"),
                    F.col("batch_id").alias("c"), F.col("run_name").alias("d"),
                    *[F.col(c).alias(f"_{c}") for c in fields])
    best = (with_id.groupBy("id").agg(F.min(rank).alias("r"))
            .select(*[F.col(f"r._{c}").alias(c) for c in fields]))
    from_archive = best.join(feed.select("id"), "id", "left_anti").select(*fields, F.lit("archive").alias("origin"))
    no_id = archive.where(F.col("id").isNull()).select(*fields).dropDuplicates().withColumn("origin", F.lit("archive"))
    return feed.unionByName(from_archive).unionByName(no_id)


def status_archive_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Remove copies left by batches appended twice, rewriting only the folders that hold some.

    Returns the distinct rows with the number of times each occurred.
    """
    table = job_folder(spark, "status-repair") + "/status"
    status_table.create(tables.status_archive(spark, folder), table)
    before = job_folder(spark, "status-copies")
    D.distinct_rows_with_copies(status_table.read(spark, table)).write.parquet(before)
    repair_copies(spark, table)
    # The rows come from the repaired table, so a copy left in it would show.
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"b.{c}")) for c in status_table.STATUS_COLUMNS]
    return (status_table.read(spark, table).alias("t").join(spark.read.parquet(before).alias("b"), same)
            .select("t.*", "copies"))


def status_table_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the many small files that a load leaves in the status table into one partition per day."""
    table = job_folder(spark, "status-compact") + "/status"
    archive = status_table.grouped(tables.status_archive(spark, folder))
    versions.publish(archive.hint("rebalance", *status_table.FOLDERS), table, *status_table.FOLDERS)
    compact_by_day(spark, table)
    return versions.read(spark, table)


def compact_by_day(spark: SparkSession, table: str) -> None:
    """Replace a published status table by the same rows with their ``day`` of creation, partitioned by it.

    Spark splits the files of a large day and joins those of small ones.
    """
    rows = versions.read(spark, table).select(*status_table.STATUS_COLUMNS)
    rows = rows.withColumn("day", F.to_date(created_at_utc(F.col("createdAt"))))
    versions.publish(rows.hint("rebalance", "day"), table, "day")


COMPACTED_STATUSES_SQL = """
SELECT *, CAST(COALESCE(try_strptime("createdAt", '%b %-d, %Y %-I:%M:%S %p'),
                        try_strptime("createdAt", '%Y-%m-%dT%H:%M:%SZ')) AS DATE) AS day
FROM (SELECT "createdAt", "user", text, "retweetCount", id, run_name, batch_id FROM status_archive)
"""


def feed_all_fields_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every field that the feed carries, at any depth, with one schema inferred from all its lines.

    Writes a table of typed records, and the schema as JSON text for later
    lines. Members whose names differ only by case need ``spark.sql.caseSensitive``.
    """
    base = job_folder(spark, "feed-all-fields")
    lines = tables.feed_lines(spark, folder)
    schema = D.schema_of_lines(lines)
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.text(base + "/schema")
    if not schema.fields:
        return D.object_lines(lines).select("line_id", F.lit("{}").alias("record"))
    D.all_fields(lines, schema).write.parquet(base + "/records")
    return spark.read.parquet(base + "/records").select("line_id", F.to_json("record", {"ignoreNullFields": "true"}).alias("record"))


def repair_copies(spark: SparkSession, table: str) -> int:
    """Rewrite, with one copy of each row, only the folders holding copies.

    The repaired folders are first written to a staging folder, so the
    overwrite reads a fixed input rather than the table it replaces. Returns
    the number of batches that held copies.
    """
    rows = status_table.read_stored(spark, table)
    per_row = rows.groupBy(*rows.columns).agg(F.count("*").alias("_n"))
    dirty = per_row.where(F.col("_n") > 1).select(*status_table.FOLDERS).distinct()
    staging = job_folder(spark, "status-repair-staging")
    per_row.join(dirty, status_table.FOLDERS, "left_semi").write.parquet(staging)
    fixed = spark.read.parquet(staging)
    n = fixed.where(F.col("_n") > 1).select(*status_table.PARTITIONS).distinct().count()
    if n:
        status_table.replace_folders(fixed.drop("_n"), table)
    return n


def status_id_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill in the ids that rows of the earlier table version lack, from the feed lines with the same statuses.

    The filled table replaces the old one in one step. Returns its rows with
    the number of ids that each row without one could have had.
    """
    base = job_folder(spark, "status-ids")
    table = base + "/status"
    versions.publish(status_table.align(tables.status_archive(spark, folder)), table)
    D.filled_ids(versions.read(spark, table), tables.feed_lines(spark, folder)).write.parquet(base + "/filled")
    filled = spark.read.parquet(base + "/filled")
    versions.publish(filled.drop("candidates"), table)
    return filled


FILLED_IDS_SQL = f"""
WITH known AS (SELECT "createdAt", text, "user".id AS author, count(DISTINCT id) AS n, min(id) AS id
               FROM {STATUS_ROWS_SQL} s WHERE id IS NOT NULL GROUP BY ALL)
SELECT a."createdAt", a."user", a.text, a."retweetCount", COALESCE(a.id, CASE WHEN n = 1 THEN k.id END) AS id,
  run_name, batch_id, CASE WHEN a.id IS NULL THEN COALESCE(n, 0) END AS candidates
FROM status_archive a LEFT JOIN known k ON a."createdAt" = k."createdAt" AND a.text = k.text AND a."user".id = k.author
"""


UPSERTED_STATUSES_SQL = f"""
WITH s AS {STATUS_ROWS_SQL},
feed AS (SELECT "createdAt", "user", text, "retweetCount", id, 'feed' AS origin FROM s WHERE id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) = 1),
arch AS (SELECT "createdAt", "user", text, "retweetCount", id, 'archive' AS origin FROM status_archive
         WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM feed)
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY "retweetCount" DESC NULLS LAST, batch_id, run_name) = 1),
noid AS (SELECT DISTINCT "createdAt", "user", text, "retweetCount", id, 'archive' AS origin FROM status_archive
         WHERE id IS NULL)
SELECT * FROM feed UNION ALL SELECT * FROM arch UNION ALL SELECT * FROM noid
"""

LEDGER_AFTER_WRITE_SQL = f"""
WITH cur AS {CUR}, snap AS ({SNAPSHOT_SQL}),
new AS (SELECT '{CONSUMER}' AS consumer, batch_time_ms, topic, "partition", from_offset, until_offset FROM snap)
SELECT * FROM new
UNION ALL
SELECT consumer, batch_time_ms, topic, "partition", from_offset, until_offset FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.consumer = c.consumer AND n.batch_time_ms = c.batch_time_ms
                  AND n.topic = c.topic AND n."partition" = c."partition")
"""
