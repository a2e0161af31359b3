"""Log and replay jobs against their SQL statements on DuckDB.

Statements whose key or value come out as bytes are decoded in Python with the
standard replacement decoder, which substitutes U+FFFD per maximal invalid
subpart, the same rule the jobs follow.
"""

import os

import pytest

from tests.compare import assert_same, duck
from tidemark.plans import log_jobs as G
from tidemark.plans import replay_jobs as R

CASES = [
    (G.batch_assign, G.BATCH_OF_MESSAGE_SQL, ()),
    (G.offset_ranges, G.ACTIVE_RANGES_SQL, ()),
    (G.offset_snapshot, G.SNAPSHOT_SQL, ()),
    (G.progress_report, G.PROGRESS_SQL, ()),
    (G.batch_counts, G.RECORDS_PER_BATCH_SQL, ()),
    (G.batch_preview, G.PREVIEW_RAW_SQL, ("key", "value")),
    (G.decode_messages, G.MESSAGES_RAW_SQL, ("key", "value")),
    (G.log_duplicate_report, G.DUPLICATE_POSITIONS_SQL, ()),
    (G.log_offset_gaps, G.OFFSET_GAPS_SQL, ()),
    (G.late_message_report, G.LATE_MESSAGES_SQL, ()),
    (G.partition_load_report, G.PARTITION_LOAD_RAW_SQL, ("top_key",)),
    (G.heavy_keys_per_batch, G.HEAVY_KEYS_RAW_SQL, ("key",)),
    (R.read_beginning, R.FROM_BEGINNING_SQL, ()),
    (R.read_latest, R.FROM_LATEST_SQL, ()),
    (R.replay_from_batch, R.REPLAY_FROM_START_OF_BATCH_SQL, ()),
    (R.replay_after_batch, R.REPLAY_AFTER_END_OF_BATCH_SQL, ()),
    (R.read_start_mode, R.START_MODE_REPLAY_SQL, ()),
    (R.derived_replay_slice, R.DERIVED_REPLAY_RAW_SQL, ("key", "value")),
    (R.consumer_lag, R.CONSUMER_LAG_SQL, ()),
    (R.ledger_range_counts, R.RANGE_MESSAGES_SQL, ()),
    (R.replay_coverage_check, R.REPLAY_COVERAGE_SQL, ()),
    (R.ledger_gap_messages, R.GAP_MESSAGES_SQL, ()),
    (R.replay_lost_messages, R.LOST_MESSAGES_SQL, ()),
    (R.consumer_delivery_counts, R.DELIVERY_COUNTS_SQL, ()),
    (R.replay_snapshot_vs_active, R.SNAPSHOT_VS_ACTIVE_SQL, ()),
    (R.restart_request_replay, R.REQUEST_REPLAY_SIZE_SQL, ()),
    (R.topic_list_normalize, R.TOPIC_LISTS_SQL, ()),
]


def decoded_sql(con, sql, cols):
    """Wrap ``sql`` so the named byte columns are decoded by a Python function."""
    if not cols:
        return sql
    con.create_function("utf8_replace", lambda b: None if b is None else bytes(b).decode("utf-8", "replace"),
                        ["BLOB"], "VARCHAR", null_handling="special")
    names = con.sql(sql).columns
    sel = ", ".join(f'utf8_replace("{c}") AS "{c}"' if c in cols else f'"{c}"' for c in names)
    return f"SELECT {sel} FROM ({sql})"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,decode", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql, decode):
    path = os.path.join(data_dir, folder)
    con = duck(path)
    assert_same(job(spark, path), con, decoded_sql(con, sql, decode))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_key_estimates_within_error(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got = {(r["batch_time_ms"], r["topic"]): (r["messages"], r["distinct_keys"])
           for r in G.approx_distinct_keys_per_batch(spark, path).collect()}
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(path).sql(G.EXACT_DISTINCT_KEYS_SQL).fetchall()}
    assert got.keys() == exact.keys()
    within5 = 0
    for k, (n, d) in exact.items():
        assert got[k][0] == n
        err = abs(got[k][1] - d) / max(d, 1)
        within5 += err <= 0.05
        if d >= 100:
            assert err <= 0.10
    assert within5 >= 0.95 * len(exact)
