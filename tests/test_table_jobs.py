"""Jobs that write tables: results against SQL, and the write rules they keep."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tidemark.plans import feed_jobs, table_jobs as J
from tidemark.sources import tables

CASES = [
    (J.ledger_write, J.LEDGER_AFTER_WRITE_SQL),
    (J.log_archive_load, J.CLEAN_LOG_SQL),
    (J.status_upsert_by_id, J.UPSERTED_STATUSES_SQL),
    (J.status_archive_repair, feed_jobs.DISTINCT_ARCHIVE_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    path = os.path.join(data_dir, folder)
    assert_same(job(spark, path), duck(path), sql)


def test_feed_load_keeps_archive_and_adds_one_partition_per_file(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    out = J.feed_to_status_table(spark, path, run_name="feed-test")
    expected_new = feed_jobs.batch_sql_view(spark, path)
    new = out.where(F.col("run_name") == "feed-test")
    assert new.count() == expected_new.count()
    # batch ids are equal within a file and distinct between files
    per_batch = new.groupBy("batch_id").count().count()
    files = expected_new.select("file_name").distinct().count()
    assert per_batch == files
    old = out.where(F.col("run_name") != "feed-test")
    assert old.count() == tables.status_archive(spark, path).count()
    assert old.exceptAll(tables.status_archive(spark, path).select(*old.columns)).isEmpty()


def made_up_statuses(spark, first: int, last: int, text: str):
    """One made-up status in each of the batches ``first`` to ``last`` - 1."""
    return spark.range(first, last).selectExpr("'Mar 1, 2026 1:00:00 AM' AS createdAt", "named_struct('id', id, 'screenName', 'a', 'lang', 'en') AS user",
                                               f"'{text}' AS text", "id AS retweetCount", "id", "'r' AS run_name", "id AS batch_id")


def test_archive_load_quarantines_and_reruns_replace(spark):
    import datetime as dt
    import tempfile

    from tidemark.schemas import LOG_SCHEMA
    from tidemark.sinks import log_table

    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # made-up rows: one clean message twice, then each kind of invalid row
    rows = [
        (b"k", b"v", "t", 0, 1, ts, 0), (b"k", b"v", "t", 0, 1, ts, 0),
        (b"k", b"v", None, 0, 2, ts, 0),
        (b"k", b"v", "t", 0, -3, ts, 0),
        (b"k", b"v", "t", 0, 4, ts, 7),
        (b"a", b"v", "t", 0, 5, ts, 0), (b"b", b"v", "t", 0, 5, ts, 0),
    ]
    log = spark.createDataFrame([(bytearray(k), bytearray(v), *r) for k, v, *r in rows], LOG_SCHEMA)
    clean, rejected = log_table.split_clean(log)
    assert [r["offset"] for r in clean.collect()] == [1]
    reasons = sorted((r["offset"], r["reason"]) for r in rejected.collect())
    assert reasons == [(-3, "negative_position"), (2, "missing_position"), (4, "bad_timestamp_type"),
                       (5, "conflicting_copies"), (5, "conflicting_copies")]
    path = tempfile.mkdtemp(prefix="archive-") + "/log"
    log_table.write_archive(clean, path)
    log_table.write_archive(clean, path)
    assert log_table.read_declared(spark, path).count() == 1


def test_writing_a_ledger_batch_twice_leaves_one_entry(spark):
    import tempfile

    from tidemark.sinks import ledger_table

    path = tempfile.mkdtemp(prefix="ledger-") + "/ledger"
    first = spark.createDataFrame([("c", 10, "t", 0, 0, 5), ("c", 10, "t", 1, 3, 3), ("c", 20, "t", 0, 5, 9)],
                                  "consumer string, batch_time_ms bigint, topic string, partition int, "
                                  "from_offset bigint, until_offset bigint")
    ledger_table.write_batches(first, path)
    retry = first.where("batch_time_ms = 20").selectExpr("consumer", "batch_time_ms", "topic", "partition",
                                                         "from_offset", "until_offset + 1 AS until_offset")
    ledger_table.write_batches(retry, path)
    ledger_table.write_batches(retry, path)
    rows = sorted(tuple(r) for r in ledger_table.read(spark, path).drop("written_at").collect())
    assert rows == [("c", 10, "t", 0, 0, 5), ("c", 10, "t", 1, 3, 3), ("c", 20, "t", 0, 5, 10)]
