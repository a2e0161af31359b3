"""Restart, retention and station jobs, against SQL on DuckDB and on small rows."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tidemark.operators.retention import broken_batches, first_kept
from tidemark.plans import restart_jobs as J
from tidemark.plans.station_jobs import station_flow_hourly, station_moves
from tidemark.schemas import LEDGER_SCHEMA, LOG_SCHEMA

CASES = [
    (J.live_replay_start, J.LIVE_READER_STARTS_SQL),
    (J.ledgered_ingest_resume, J.DELIVERIES_SQL),
    (J.archive_retention_trim, J.RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    path = os.path.join(data_dir, "sf0.001")
    assert_same(job(spark, path), duck(path), sql)


def _log(spark, rows):
    """Rows of (topic, offset, epoch second, value)."""
    rows = [(None, None if v is None else v.encode(), t, 0, o, s, 0) for t, o, s, v in rows]
    schema = LOG_SCHEMA.fieldNames()
    made = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp bigint, timestampType int")
    return made.withColumn("timestamp", F.timestamp_seconds("timestamp")).select(*schema)


def test_trimming_keeps_what_a_restart_reads(spark):
    log = _log(spark, [("a", o, 10 * o, None) for o in range(10)] + [("b", o, o, None) for o in range(3)])
    ledger = spark.createDataFrame([("c", 1, "a", 0, 0, 4, None), ("c", 2, "a", 0, 4, 8, None)], LEDGER_SCHEMA)
    kept = first_kept(log, ledger, 70_000)
    assert {(r.topic, r.first_kept) for r in kept.collect()} == {("a", 4), ("b", 3)}
    assert [tuple(r) for r in broken_batches(log, ledger, kept).collect()] == [("c", 1)]


def test_station_moves(spark, tmp_path):
    # Messages made up for the test.
    trip = {"start_station": "A", "end_station": "B", "start_time": 3599, "duration_s": 1}
    truck = {"from_station": "B", "to_station": "A", "bikes": 4}
    broken = [{**trip, "duration_s": "1"}, {**trip, "end_station": None}, {**trip, "start_time": 1.5},
              {**trip, "start_time": 1_772_323_200_000_000}, {**trip, "start_time": 2**63 - 1}]
    rows = [("trips", 1, 0, json.dumps(trip)), ("trips", 1, 0, json.dumps(trip)), ("trips", 2, 0, None),
            ("trips", 3, 0, "{} x"), ("rebalancing", 1, 7200, json.dumps(truck)), ("rebalancing", 2, 0, json.dumps(trip))]
    rows += [("trips", 10 + i, 0, json.dumps(b)) for i, b in enumerate(broken)]
    log = _log(spark, rows)
    assert station_moves(log).where("moves IS NULL").count() == 8
    log.write.parquet(str(tmp_path / "topic_log.parquet"))
    flow = station_flow_hourly(spark, str(tmp_path)).withColumn("hour", F.unix_seconds("hour"))
    assert sorted(map(tuple, flow.collect())) == [
        ("A", 0, 1, 0, 0, 0, -1), ("A", 7200, 0, 0, 0, 4, 4), ("B", 3600, 0, 1, 0, 0, 1), ("B", 7200, 0, 0, 4, 0, -4)]
