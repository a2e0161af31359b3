"""Ids filled in from the feed, and members of the feed's objects by day, against SQL and plain Python."""

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tidemark.operators import feed
from tidemark.plans import feed_jobs, table_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filled_ids_match_sql(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    assert_same(table_jobs.status_id_backfill(spark, path), duck(path), table_jobs.FILLED_IDS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_by_day(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    found = [tuple(r) for r in feed_jobs.feed_schema_drift(spark, path).collect()]
    # Top-level members by SQL, as a second opinion.
    source = f"read_parquet('{path}/feed_lines.parquet')"
    top = duckdb.sql(f"""
        WITH o AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, CAST(value AS JSON) AS v FROM {source}
                   WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
        m AS (SELECT day, v, unnest(json_keys(v)) AS name FROM o)
        SELECT day, name, CASE json_type(v, '$."' || name || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
            WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type(v, '$."' || name || '"')) END AS type,
          count(*), (SELECT count(*) FROM o WHERE o.day = m.day)
        FROM m GROUP BY ALL""").fetchall()
    assert top and sorted(r[:5] for r in found if "." not in r[1] and "[" not in r[1]) == sorted(top)
    first = {}
    for day, path_, kind, *_ in sorted(found):
        first.setdefault((path_, kind), day)
    assert all(is_new == (first[path_, kind] == day) for day, path_, kind, _, _, is_new in found)


def test_repeated_member_names_keep_the_last_value(spark):
    """Lines made up for the test."""
    values = ['{"id":1,"id":2}', '{"id":3,"user":{"id":4,"id":5}}', '{"id":6},"v":{"id":7}', '1,"v":2']
    lines = spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string").withColumn("file_name", F.lit("f"))
    assert sorted((r.id, r.user and r.user.id) for r in feed.status_rows(lines).collect()) == [(2, None), (3, 5)]
    assert {r.line_id: r.reason for r in feed.quarantine(lines).collect()} == {2: "malformed", 3: "malformed"}
