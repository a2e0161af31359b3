"""Outages, lost bikes, complaints and forecasts of stations, against plain Python over the same messages."""

import json
import os
import re
from bisect import bisect_right
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.test_restart_jobs import _log
from tidemark.operators import demand, stations
from tidemark.operators.timelines import count_before
from tidemark.plans import station_jobs as J
from tidemark.plans.params import FORECAST_START_MS

FOLDERS = ["sf0.01", "odd"]


def _whole(*values):
    return all(type(v) is int for v in values)


def _messages(path, topic):
    """(partition, offset, epoch microseconds, object) of every message that holds a JSON object."""
    rows = duckdb.sql(f"""SELECT DISTINCT "partition", "offset", epoch_us("timestamp"), value
                          FROM read_parquet('{path}/topic_log.parquet') WHERE topic = '{topic}' AND value IS NOT NULL""").fetchall()
    for partition, offset, at, value in rows:
        try:
            found = json.loads(value.decode("utf-8", "replace"))
        except ValueError:
            continue
        if isinstance(found, dict):
            yield partition, offset, at, found


def _reports(path, *members):
    """Per station its reports in order: (reported_at, members)."""
    latest = {}
    for partition, offset, _, m in _messages(path, "station_status"):
        values = [m.get(name) for name in members]
        if isinstance(m.get("station_id"), str) and _whole(m.get("reported_at"), *values):
            key = m["station_id"], m["reported_at"]
            latest[key] = max(latest.get(key, ((-1, -1), None)), ((partition, offset), values))
    stations_ = defaultdict(list)
    for (station, at), (_, values) in sorted(latest.items()):
        stations_[station].append((at, *values))
    return stations_


@pytest.mark.parametrize("folder", FOLDERS)
def test_outages(spark, data_dir, folder):
    path, expected = os.path.join(data_dir, folder), []
    for station, reports in _reports(path, "bikes_available", "docks_available").items():
        for i, problem in ((1, "empty"), (2, "full")):
            run = []
            for report in [*reports, None]:
                if report and report[i] == 0:
                    run.append(report[0])
                elif run:
                    expected.append((station, problem, run[0], report and report[0], len(run)))
                    run = []
    found = [tuple(r) for r in J.station_outage_periods(spark, path).collect()]
    assert found and sorted(found, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stock_changes(spark, data_dir, folder):
    path, moves, expected = os.path.join(data_dir, folder), defaultdict(list), []
    for *_, m in _messages(path, "trips"):
        if isinstance(m.get("start_station"), str) and isinstance(m.get("end_station"), str) and _whole(m.get("start_time"), m.get("duration_s")):
            moves[m["start_station"]].append((m["start_time"], -1))
            moves[m["end_station"]].append((m["start_time"] + m["duration_s"], 1))
    for _, _, at, m in _messages(path, "rebalancing"):
        if isinstance(m.get("from_station"), str) and isinstance(m.get("to_station"), str) and _whole(m.get("bikes")):
            moves[m["from_station"]].append((at / 1e6, -m["bikes"]))
            moves[m["to_station"]].append((at / 1e6, m["bikes"]))
    for station, reports in _reports(path, "bikes_available").items():
        for (before, had), (now, has) in zip(reports, reports[1:]):
            flow = sum(bikes for at, bikes in moves[station] if before < at <= now)
            expected.append((station, now, before, has - had, flow, has - had - flow))
    found = [tuple(r) for r in J.station_stock_reconcile(spark, path).collect()]
    assert found and sorted(found) == sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_posts_about_stations(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    reports = _reports(path, "bikes_available", "docks_available")
    found = {(r.id, r.station): (r.bikes_available, r.docks_available, r.reported_at)
             for r in J.status_station_check(spark, path).collect()}
    posts = {}
    rows = duckdb.sql(f"SELECT landed_at, line_id, value FROM read_parquet('{path}/feed_lines.parquet') ORDER BY 1, 2").fetchall()
    made = spark.createDataFrame([(i, v) for i, (_, _, v) in enumerate(rows)], "i int, v string")
    times = dict(made.select("i", F.unix_seconds(stations.S.created_at_utc(F.get_json_object("v", "$.createdAt")))).collect())
    for i, (_, _, value) in enumerate(rows):
        try:
            post = json.loads(value or "")
        except ValueError:
            continue
        if isinstance(post, dict) and _whole(post.get("id")) and isinstance(post.get("text"), str) and times[i] is not None:
            posts[post["id"]] = times[i], post["text"]
    expected = {}
    for id_, (at, text) in posts.items():
        for m in re.finditer(r"ST-[0-9]{4}", text, re.IGNORECASE | re.ASCII):
            if not (text[m.start() - 1:m.start()].isalnum() or text[m.end():m.end() + 1].isalnum()):
                known = reports[m[0].upper()]
                n = bisect_right([r[0] for r in known], at)
                expected[id_, m[0].upper()] = (known[n - 1][1], known[n - 1][2], known[n - 1][0]) if n else (None, None, None)
    assert found == expected


def test_station_names_stand_alone(spark):
    """Texts made up for the test."""
    post = lambda i, text: (i, None, "f", json.dumps({"id": i, "createdAt": "2026-03-04T03:05:09Z", "text": text}))
    lines = spark.createDataFrame([post(1, "st-0001, ST-0001 (ST-0002)!"), post(2, "xST-0001 ST-00012 éST-0003 ST-0004é ST-004")],
                                  "line_id bigint, landed_at timestamp, file_name string, value string")
    assert sorted((r.id, r.station) for r in stations.station_mentions(lines).collect()) == [(1, "ST-0001"), (1, "ST-0002")]


def test_counts_go_on_over_days(spark):
    rows = spark.createDataFrame([("a", d * 40_000, d % 3 == 0) for d in range(-9, 9)] + [("b", 0, True)], "k string, at bigint, c boolean")
    counted = count_before(rows, ["k"], ["at"], F.col("c")).where("k = 'a'").orderBy("at").collect()
    assert [r.before for r in counted] == [sum(r.c for r in counted[:i]) for i in range(len(counted))]


def test_forecast_repeats_equal_weeks_and_keeps_a_mean_without_rhythm(spark):
    """Trips made up for the test: one station with equal weeks, one with a departure at another hour each week."""
    start = FORECAST_START_MS // 1000
    trips = [("rhythm", start - w * 604_800 + h * 3600) for w in (0, 1, 2, 3) for h in (8, 8, 8, 17, 100)]
    trips += [("none", start - w * 604_800 + w * 3600) for w in (1, 2, 3)] + [("new", start), ("old", start - 4 * 604_800)]
    log = _log(spark, [("trips", i, 0, json.dumps({"start_station": s, "start_time": t})) for i, (s, t) in enumerate(trips)])
    rows = demand.forecast(demand.hourly_departures(log, start), start).withColumn("hour", F.unix_seconds("hour")).collect()
    assert len(rows) == 2 * 168 and {r.station for r in rows} == {"rhythm", "none"}
    assert all(abs(r.forecast - r.departures) < 1e-9 for r in rows if r.station == "rhythm")
    assert sum(r.departures for r in rows if r.station == "rhythm") == 5
    assert all(abs(r.forecast - 3 / 504) < 1e-9 for r in rows if r.station == "none")


def test_forecast_is_about_as_good_as_the_mean_or_better(spark, data_dir):
    rows = J.station_demand_forecast(spark, os.path.join(data_dir, "sf0.1"))
    start = FORECAST_START_MS // 1000
    past = demand.hourly_departures(spark.read.parquet(os.path.join(data_dir, "sf0.1", "topic_log.parquet")), start)
    mean = past.where("hour < 0").groupBy("station").agg((F.sum("departures") / 504).alias("mean"))
    error = rows.join(mean, "station").agg(F.expr("sum(pow(forecast - departures, 2))"), F.expr("sum(pow(mean - departures, 2))")).first()
    assert rows.where("forecast < 0").isEmpty() and error[0] <= 1.1 * error[1], error
