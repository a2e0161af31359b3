"""An eight-message log in 10-second batches with every edge the ledger must
keep: a null key, a null and an empty value, invalid UTF-8, a partition whose
first retained offset is not 0, a message on a batch boundary, a partition
idle for two batches, and a missing offset."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators import ledger as L
from tidemark.operators.log import active_ranges, batch_counts, messages, snapshot
from tidemark.schemas import LOG_SCHEMA
from tidemark.sources import log as S

I = 10_000


def _ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


@pytest.fixture(scope="module")
def log(spark):
    # made up for the test, including the invalid UTF-8 bytes
    rows = [
        (None, b"v0", "a", 0, 0, _ts(1000), 0),
        (b"k1", None, "a", 0, 1, _ts(2000), 0),
        (b"k2", b"a\xffb", "a", 1, 0, _ts(3000), 0),
        (b"k3", b"v3", "b", 0, 5, _ts(4000), 0),
        (b"k4", b"v4", "a", 0, 2, _ts(10000), 0),
        (b"k5", b"", "b", 0, 6, _ts(15000), 0),
        (b"k6", b"v6", "a", 1, 1, _ts(31000), 0),
        (b"k7", b"v7", "a", 0, 4, _ts(32000), 0),
    ]
    return spark.createDataFrame([(bytearray(k) if k is not None else None,
                                   bytearray(v) if v is not None else None, *rest) for k, v, *rest in rows],
                                 LOG_SCHEMA)


EXPECTED = {
    10000: {("a", 0): (0, 2), ("a", 1): (0, 1), ("b", 0): (5, 6)},
    20000: {("a", 0): (2, 3), ("a", 1): (1, 1), ("b", 0): (6, 7)},
    30000: {("a", 0): (3, 3), ("a", 1): (1, 1), ("b", 0): (7, 7)},
    40000: {("a", 0): (3, 5), ("a", 1): (1, 2), ("b", 0): (7, 7)},
}


@pytest.fixture(scope="module")
def ledger(spark, log):
    snap = snapshot(log, I)
    return snap.select(F.lit("c").alias("consumer"), "batch_time_ms", "topic", "partition", "from_offset",
                       "until_offset", F.current_timestamp().alias("written_at"))


def test_snapshot_keeps_idle_partitions(log):
    got = {}
    for r in snapshot(log, I).collect():
        got.setdefault(r["batch_time_ms"], {})[(r["topic"], r["partition"])] = (r["from_offset"], r["until_offset"])
    assert got == EXPECTED


def test_active_ranges_omit_idle_partitions(log):
    rows = active_ranges(messages(log, "timestamp"), I).collect()
    assert len(rows) == 7


def test_counts_include_empty_batch(log):
    assert {r["batch_time_ms"]: r["records"] for r in batch_counts(log, I).collect()} == {
        10000: 4, 20000: 2, 30000: 0, 40000: 2}


@pytest.mark.parametrize("t,from_rows,until_rows", [(10000, 8, 4), (20000, 4, 2), (30000, 2, 2), (40000, 2, 0)])
def test_replay_sizes(log, ledger, t, from_rows, until_rows):
    assert S.replay_from_batch(log, ledger, "c", t).count() == from_rows
    assert S.replay_after_batch(log, ledger, "c", t).count() == until_rows


def test_start_modes(log, ledger):
    assert S.read_from_start(log, ledger, "c", ["a", "b"], "beginning").count() == 8
    with pytest.raises(LookupError):
        S.read_from_start(log, ledger, "c", ["a"], "25000")
    for bad in ["Beginning", " 20000", "2024-01-16", "latest", "", None]:
        with pytest.raises(ValueError):
            S.read_from_start(log, ledger, "c", ["a"], bad)


def test_positions_json(ledger):
    cur = L.current_ledger(ledger)
    row = L.positions_json(cur).where("batch_time_ms = 20000").first()
    assert json.loads(row["positions"]) == {"a": {"0": 2, "1": 1}, "b": {"0": 6}}


def test_decoding_replaces_invalid_bytes(log):
    from tidemark.functions.decode import decoded_message
    rows = {(r["topic"], r["partition"], r["offset"]): r for r in messages(log, "key", "value")
            .select(*decoded_message()).collect()}
    assert rows[("a", 1, 0)]["value"] == "a�b"
    assert rows[("a", 0, 0)]["key"] is None
    assert rows[("b", 0, 6)]["value"] == ""
