"""Ledger jobs against their SQL statements on DuckDB, on two table folders."""

import os

import pytest

from tests.compare import assert_same, duck
from tidemark.plans import ledger_jobs as J

CASES = [
    (J.ledger_current, J.LEDGER_CURRENT_SQL),
    (J.ledger_lookup, J.REQUESTED_RANGES_SQL),
    (J.restart_point_check, J.RESTART_POINT_VALIDITY_SQL),
    (J.start_positions, J.BATCH_START_POSITIONS_SQL),
    (J.ledger_inspect, J.BATCH_INSPECTION_SQL),
    (J.ranges_pack, J.PACKED_RANGES_SQL),
    (J.ranges_unpack, J.UNPACKED_RANGES_SQL),
    (J.positions_json, J.POSITIONS_JSON_SQL),
    (J.nth_range, J.THIRD_RANGE_SQL),
    (J.ledger_batch_times, J.BATCH_TIMES_SQL),
    (J.group_resume_positions, J.RESUME_POSITIONS_SQL),
    (J.ledger_audit, J.CHAIN_BREAKS_SQL),
    (J.ledger_reader, J.BATCH_RANGES_SQL),
    (J.ledger_fill_idle, J.FILLED_LEDGER_SQL),
    (J.ledger_write_latency, J.WRITE_LATENCY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    path = os.path.join(data_dir, folder)
    assert_same(job(spark, path), duck(path), sql)
