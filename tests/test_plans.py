"""Physical plans: pushed offset filters, broadcast positions, pruned scans,
and no Python evaluation anywhere."""

import contextlib
import io
import os
import re

import pytest

from tidemark.operators import stations
from tidemark.plans import feed_jobs, ledger_jobs, log_jobs, replay_jobs
from tidemark.sinks import log_table
from tidemark.sources import tables
from tidemark.sources.log import from_positions
from tidemark.streaming.topic_tables import typed_messages


def plan_of(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_replay_pushes_offsets_and_broadcasts_positions(spark, folder):
    plan = plan_of(replay_jobs.replay_from_batch(spark, folder))
    assert "GreaterThanOrEqual(offset," in plan
    assert "BroadcastHashJoin" in plan


def test_many_start_positions_still_push_an_offset_filter(spark, tmp_path):
    rows = spark.range(1000).selectExpr(
        "cast(null AS binary) AS key", "encode(cast(id AS string), 'utf-8') AS value", "if(id % 2 = 0, 'a', 'b') AS topic",
        "cast(id % 100 AS int) AS partition", "id AS offset", "timestamp_millis(id) AS timestamp", "0 AS timestampType")
    rows.write.parquet(str(tmp_path / "log"))
    starts = spark.range(100).selectExpr("if(id % 2 = 0, 'a', 'b') AS topic", "cast(id AS int) AS partition",
                                         "500 + id AS start_offset")
    replay = from_positions(spark.read.parquet(str(tmp_path / "log")), starts, "start_offset")
    scan = plan_of(replay).split("PushedFilters:")[1].split("\n")[0]
    assert "GreaterThanOrEqual(offset,500)" in scan and "GreaterThanOrEqual(offset,501)" in scan
    assert sorted(r.offset for r in replay.collect()) == list(range(500, 1000))


def test_replay_of_an_archive_reads_only_folders_from_its_start_on(spark, tmp_path):
    size = 1_000_000
    rows = spark.range(4).selectExpr(
        "cast(null AS binary) AS key", "cast(null AS binary) AS value", "'a' AS topic", "0 AS partition", f"id * {size} AS offset",
        "timestamp_millis(id) AS timestamp", "0 AS timestampType")
    log_table.write_archive(rows, str(tmp_path / "log"))
    starts = spark.createDataFrame([("a", 0, 2 * size)], "topic string, partition int, start_offset bigint")
    replay = from_positions(log_table.read_archive(spark, str(tmp_path / "log")), starts, "start_offset")
    assert "offset_range" in plan_of(replay).split("PartitionFilters:")[1].split("\n")[0]
    assert sorted(r.offset for r in replay.collect()) == [2 * size, 3 * size]


def test_projection_reaches_the_scan(spark, folder):
    plan = plan_of(ledger_jobs.ledger_batch_times(spark, folder))
    assert "from_offset" not in plan.split("ReadSchema:")[1].split("\n")[0]
    plan = plan_of(log_jobs.log_offset_gaps(spark, folder))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "value" not in schema and "key" not in schema


@pytest.mark.parametrize("job", [feed_jobs.feed_parse, feed_jobs.feed_quarantine, log_jobs.decode_messages,
                                 log_jobs.partition_load_report, replay_jobs.ledger_range_counts])
def test_no_python_evaluation(spark, folder, job):
    plan = plan_of(job(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_ordered_scans_are_split_by_offset_chunk(spark, folder):
    plan = plan_of(log_jobs.late_message_report(spark, folder))
    assert "hashpartitioning(topic" in plan and "_c" in plan


def test_coverage_adds_each_message_once_from_both_ends(spark, folder):
    """A frame from a row to the end of its chunk would add up the rest of the chunk again for every row."""
    plan = plan_of(replay_jobs.replay_coverage_check(spark, folder)).lower()
    assert "unboundedpreceding$(), currentrow$()" in plan
    assert not re.search(r"(?<!unboundedpreceding\$\(\)), unboundedfollowing", plan)


def test_bike_moves_parse_each_message_once(spark, folder):
    """A filter on the moves below the projection that parses would parse the value again for every member."""
    log = tables.topic_log(spark, folder)
    parses = lambda rows: plan_of(rows).lower().count("parsejson")
    assert 0 < parses(stations.bike_moves(log)) <= parses(typed_messages(log))
    assert parses(stations.station_reports(log, "bikes_available")) <= parses(typed_messages(log))


def test_messages_are_read_and_shuffled_once_at_every_size(spark, folder):
    plan = plan_of(log_jobs.decode_messages(spark, folder)).split("\n\n")[0]
    assert plan.count("Scan parquet") == 1 and plan.count("Exchange") == 1
