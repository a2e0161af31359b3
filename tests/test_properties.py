"""Laws of the ledger operators on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from tidemark.operators import ledger as L
from tidemark.operators.log import snapshot
from tidemark.operators.chunks import CHUNK
from tidemark.operators.positions import count_below
from tidemark.schemas import LOG_SCHEMA

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

offsets = st.lists(st.integers(min_value=0, max_value=3 * CHUNK + 10), min_size=0, max_size=40, unique=True)
positions = st.lists(st.integers(min_value=0, max_value=3 * CHUNK + 20), min_size=1, max_size=10)


@SETTINGS
@given(offs=offsets, pos=positions)
def test_count_below_matches_brute_force(spark, offs, pos):
    msgs = spark.createDataFrame([("t", 0, o) for o in offs], "topic string, partition int, offset bigint")
    ps = spark.createDataFrame([(i, "t", 0, p) for i, p in enumerate(pos)],
                               "id int, topic string, partition int, pos bigint")
    got = {r["id"]: (r["below"], r["total"]) for r in count_below(msgs, ps, "pos").collect()}
    assert got == {i: (sum(1 for o in offs if o < p), len(offs)) for i, p in enumerate(pos)}


log_rows = st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 1), st.integers(0, 50),
                              st.integers(0, 100_000)), min_size=1, max_size=30)


def _log(spark, rows):
    seen = {}
    for t, p, o, ms in rows:
        seen.setdefault((t, p, o), ms)
    data = [(None, None, t, p, o, dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc), 0)
            for (t, p, o), ms in seen.items()]
    return spark.createDataFrame(data, LOG_SCHEMA)


@SETTINGS
@given(rows=log_rows)
def test_snapshot_ranges_chain(spark, rows):
    snap = snapshot(_log(spark, rows), 10_000).collect()
    by_part = {}
    for r in snap:
        assert r["from_offset"] <= r["until_offset"]
        by_part.setdefault((r["topic"], r["partition"]), []).append(r)
    batches = {r["batch_time_ms"] for r in snap}
    for part in by_part.values():
        part.sort(key=lambda r: r["batch_time_ms"])
        assert len(part) == len(batches)
        for prev, cur in zip(part, part[1:]):
            assert cur["from_offset"] == prev["until_offset"]


@SETTINGS
@given(rows=log_rows)
def test_unpack_undoes_pack(spark, rows):
    snap = snapshot(_log(spark, rows), 10_000)
    cur = L.current_ledger(snap.select(F.lit("c").alias("consumer"), "*", F.current_timestamp().alias("written_at")))
    back = L.unpack_ranges(L.pack_ranges(cur)).drop("idx")
    plain = cur.select("consumer", "batch_time_ms", "topic", "partition", "from_offset", "until_offset")
    assert back.exceptAll(plain).isEmpty() and plain.exceptAll(back).isEmpty()


@SETTINGS
@given(rows=log_rows)
def test_each_message_in_exactly_one_range_and_replays_cover_the_log(spark, rows):
    from tidemark.sources.log import replay_from_batch

    log = _log(spark, rows)
    snap = snapshot(log, 10_000)
    ranges = snap.collect()
    msgs = [(r["topic"], r["partition"], r["offset"]) for r in log.select("topic", "partition", "offset").collect()]
    for t, p, o in msgs:
        hits = [r for r in ranges if (r["topic"], r["partition"]) == (t, p) and r["from_offset"] <= o < r["until_offset"]]
        assert len(hits) == 1
    ledger = snap.select(F.lit("c").alias("consumer"), "*", F.current_timestamp().alias("written_at"))
    for b in sorted({r["batch_time_ms"] for r in ranges})[:3]:
        starts = {(r["topic"], r["partition"]): r["from_offset"] for r in ranges if r["batch_time_ms"] == b}
        replayed = {(r["topic"], r["partition"], r["offset"])
                    for r in replay_from_batch(log, ledger, "c", b).select("topic", "partition", "offset").collect()}
        before = {m for m in msgs if m[2] < starts[(m[0], m[1])]}
        assert before | replayed == set(msgs) and not (before & replayed)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(blobs=st.lists(st.binary(max_size=12), min_size=1, max_size=200))
def test_decoding_matches_the_replacement_rule(spark, blobs):
    from tidemark.functions.decode import utf8_text

    fixed = [b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xc0\xaf", b"\xe2\x82", b"a\xffb", b"\xf0\x9f\x9a\xb2"]
    data = [(i, bytearray(b)) for i, b in enumerate(blobs + fixed)]
    df = spark.createDataFrame(data, "i int, b binary")
    got = {r["i"]: r["s"] for r in df.select("i", utf8_text(F.col("b")).alias("s")).collect()}
    assert got == {i: bytes(b).decode("utf-8", "replace") for i, b in data}
