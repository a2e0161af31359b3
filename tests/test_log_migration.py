"""The renumbered log and its ledger."""

import os

import pytest

from tests.compare import assert_same, duck
from tidemark.plans import migration_jobs as J
from tidemark.sinks import ledger_table, log_table
from tidemark.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_positions_match_sql(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    assert_same(J.log_migrate_with_ledger(spark, path), duck(path), J.MOVED_POSITIONS_SQL)


def test_every_batch_replays_the_same_messages(spark, data_dir, tmp_path):
    path, base = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    J.migrate_log(tables.topic_log(spark, path), tables.offset_ledger(spark, path), base)
    con = duck(path)
    log, ledger = log_table.read_archive(spark, base + "/log").toPandas(), ledger_table.read(spark, base + "/ledger").toPandas()
    assert len(log) and len(ledger)
    con.register("new_log", log)
    con.register("new_ledger", ledger)
    replay = """SELECT consumer, batch_time_ms, l.topic, l."partition", count(*) AS n, sum(hash(l.key, l.value, epoch_us(l."timestamp"))) AS content
                FROM {log} l JOIN {ledger} r ON r.topic = l.topic AND r."partition" = l."partition"
                  AND l."offset" >= r.from_offset {until} GROUP BY ALL ORDER BY ALL"""
    for until in ("", 'AND l."offset" < r.until_offset'):
        old = con.sql(replay.format(log="(SELECT DISTINCT * FROM topic_log)", ledger=J.CURRENT_LEDGER_SQL, until=until)).fetchall()
        assert old and old == con.sql(replay.format(log="new_log", ledger="new_ledger", until=until)).fetchall()
