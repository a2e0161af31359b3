"""Jobs that move a stored log together with the ledger that points into it."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import migration as M
from tidemark.operators.ledger import current_ledger
from tidemark.plans.params import CURRENT_LEDGER_SQL
from tidemark.schemas import LEDGER_KEY
from tidemark.sinks import ledger_table, log_table
from tidemark.sinks.storage import job_folder
from tidemark.sources import tables


def migrate_log(log: DataFrame, ledger: DataFrame, base: str) -> DataFrame:
    """Write the renumbered log to ``base``/log and its ledger to ``base``/ledger; returns old and new positions.

    Raises ``ValueError`` before the ledger is written if a partition has not kept its messages.
    """
    spark = log.sparkSession
    M.chunk_counts(log).write.parquet(base + "/chunks")
    chunks = spark.read.parquet(base + "/chunks")
    log_table.write_archive(M.renumbered(log, chunks), base + "/log")
    wrong = M.miscounted(log_table.read_archive(spark, base + "/log"), chunks).first()
    if wrong:
        raise ValueError(f"partition {wrong.partition} of {wrong.topic} has other messages than before: {wrong.n}, not {wrong.had}")
    M.translated(current_ledger(ledger), log).write.parquet(base + "/positions")
    positions = spark.read.parquet(base + "/positions")
    ledger_table.write_batches(positions.drop("old_from", "old_until"), base + "/ledger")
    return positions.select(*LEDGER_KEY, "old_from", "old_until", "from_offset", "until_offset")


def log_migrate_with_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Move the log to one that numbers its messages afresh; every recorded batch still replays the same messages."""
    return migrate_log(tables.topic_log(spark, folder), tables.offset_ledger(spark, folder), job_folder(spark, "log-migration"))


MOVED_POSITIONS_SQL = f"""
WITH m AS (SELECT topic, "partition", "offset", row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS n
           FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_log))
SELECT consumer, batch_time_ms, c.topic, c."partition", from_offset AS old_from, until_offset AS old_until,
  COALESCE(f.n, 0) AS from_offset, COALESCE(u.n, 0) AS until_offset
FROM {CURRENT_LEDGER_SQL} c
ASOF LEFT JOIN m f ON f.topic = c.topic AND f."partition" = c."partition" AND c.from_offset > f."offset"
ASOF LEFT JOIN m u ON u.topic = c.topic AND u."partition" = c."partition" AND c.until_offset > u."offset"
"""
