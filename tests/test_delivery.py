"""What streams remember: delivered positions, finished batches and the state of keyed topics."""

import datetime as dt
import json
import os
import random

import pytest
from tests.test_late_and_broken_input import LOG
from tidemark.plans import restart_jobs
from tidemark.sinks import ledger_table

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
DELIVERED = "topic string, partition int, offset bigint"


@pytest.mark.parametrize("stopped", ["overwrite_batch", "finish_batches"])
def test_a_stop_between_ledger_and_data_loses_nothing(spark, tmp_path, monkeypatch, stopped):
    rows = [(b"k", b"v", "t", o % 2, o, NOON + dt.timedelta(minutes=o), 0) for o in range(40)]
    log, ledger, sink = spark.createDataFrame(rows, LOG), str(tmp_path / "ledger"), str(tmp_path / "sink")
    where = restart_jobs if stopped == "overwrite_batch" else ledger_table

    def stop(*_):
        raise RuntimeError("made-up stop")

    def deliver(until=None, stops=False):
        with monkeypatch.context() as m:
            if stops:
                m.setattr(where, stopped, stop)
                with pytest.raises(RuntimeError):
                    restart_jobs.deliver(log, "c", ledger, sink, 600_000, until)
            else:
                restart_jobs.deliver(log, "c", ledger, sink, 600_000, until)

    middle = int(NOON.timestamp() * 1000) + 1_200_000
    for until in (middle, None):
        deliver(until, stops=True)
        deliver(until)
    times = {r.offset: r["count"] for r in spark.read.parquet(sink).groupBy("offset").count().collect()}
    # The batch where the first run ended is read again, as its ledger alone cannot tell more.
    assert times == {o: 2 if 10 <= o < 20 else 1 for o in range(40)}


def test_restart_begins_at_the_oldest_unfinished_batch(spark, tmp_path):
    path = str(tmp_path / "ledger")
    entries = spark.createDataFrame([("c", t, "t", 0, t, t + 1) for t in (10, 20, 30)], "consumer string, batch_time_ms bigint, "
                                    "topic string, partition int, from_offset bigint, until_offset bigint")
    assert ledger_table.restart_batch(spark, path, "c") is None
    ledger_table.write_batches(entries, path)
    ledger_table.finish_batches(entries.where("batch_time_ms = 10"), path)
    assert ledger_table.restart_batch(spark, path, "c") == 20
    ledger_table.finish_batches(entries.where("batch_time_ms > 10"), path)
    assert ledger_table.restart_batch(spark, path, "c") == 30
    ledger_table.write_batches(entries.where("batch_time_ms = 20"), path)
    assert ledger_table.restart_batch(spark, path, "c") == 20
    assert ledger_table.read(spark, path).count() == 3


def plain_members(value, members):
    """What the typed column of a topic holds, from a decoded value; None where it gives no row."""
    try:
        found = json.loads(value)
    except (ValueError, TypeError):
        return None
    if not isinstance(found, dict):
        return None
    fits = {"bigint": lambda x: type(x) is int and -2**63 <= x < 2**63, "string": lambda x: type(x) is str, "boolean": lambda x: type(x) is bool}
    return tuple(found[name] if name in found and fits[kind](found[name]) else None for name, kind in members.items())
