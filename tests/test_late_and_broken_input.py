"""Late and repeated messages, broken JSON lines, ledger names and independent counts."""

import datetime as dt
import uuid

from tidemark.functions import statuses
from tidemark.operators import reports
from tidemark.plans.table_jobs import with_other_entries
from tidemark.sinks import ledger_table
from tidemark.sinks.storage import job_folder

LOG = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def test_only_whole_json_values_are_parsed(spark):
    lines = ['{"id":1}', ' {"id":2} ', '{"id":1} junk', '{"id":1}{"id":2}', '{"id":1},{"id":2}', '{"id":1}}', '[1]', '',
             None, '{"id":']
    rows = spark.createDataFrame([(x,) for x in lines], "value string")
    got = [r[0] for r in rows.select(statuses.parsed(rows.value).isNotNull()).collect()]
    assert got == [True, True, False, False, False, False, True, False, False, False]


def test_consumer_names_stay_text(spark):
    path = job_folder(spark, "names")
    entries = [(name, 1000, "trips", 0, 0, 5) for name in ("007", "2026-03-01")]
    ledger_table.write_batches(spark.createDataFrame(
        entries, "consumer string, batch_time_ms bigint, topic string, partition int, from_offset bigint, until_offset bigint"), path)
    assert sorted(r.consumer for r in ledger_table.read(spark, path).collect()) == ["007", "2026-03-01"]


def test_partitions_outside_a_snapshot_keep_their_entries(spark):
    schema = "consumer string, batch_time_ms bigint, topic string, partition int, from_offset bigint, until_offset bigint"
    new = spark.createDataFrame([("a", 1000, "trips", 0, 0, 9)], schema)
    old = spark.createDataFrame([("a", 1000, "trips", 0, 0, 5), ("a", 1000, "trips", 7, 3, 4), ("a", 2000, "trips", 7, 4, 4)],
                                schema).selectExpr("*", "timestamp'2026-03-01' AS written_at")
    got = with_other_entries(new, old).select("batch_time_ms", "partition", "until_offset").collect()
    assert sorted(map(tuple, got)) == [(1000, 0, 9), (1000, 7, 4)]


def test_coverage_counts_both_sides(spark):
    log = spark.createDataFrame([(b"k", b"v", "trips", 0, o, dt.datetime(2026, 3, 2), 0) for o in (3, 5, 5, 8, 70_000)], LOG)
    entries = spark.createDataFrame([("a", t, "trips", 0, f) for t, f in ((1, 0), (2, 5), (3, 6), (4, 70_001))],
                                    "consumer string, batch_time_ms bigint, topic string, partition int, from_offset bigint")
    got = reports.replay_coverage(entries, log).collect()
    assert sorted((r.batch_time_ms, r.before, r.replayed, r.total, r.covered) for r in got) == [
        (1, 0, 4, 4, True), (2, 1, 3, 4, True), (3, 2, 2, 4, True), (4, 4, 0, 4, True)]
