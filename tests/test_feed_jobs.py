"""Feed jobs against their SQL statements on DuckDB."""

import os

import pytest

from tests.compare import assert_same, duck
from tidemark.plans import feed_jobs as D

CASES = [
    (D.feed_parse, D.PARSED_STATUSES_SQL),
    (D.feed_quarantine, D.QUARANTINED_LINES_SQL),
    (D.status_project, D.STATUS_PROJECTION_SQL),
    (D.status_schema_versions, D.BOTH_VERSIONS_SQL),
    (D.feed_keyword_filter, D.KEYWORD_MATCHES_SQL),
    (D.feed_batch_counts, D.FEED_FILE_COUNTS_SQL),
    (D.status_dedup_latest, D.LATEST_FETCH_SQL),
    (D.status_archive_repair, D.DISTINCT_ARCHIVE_ROWS_SQL),
    (D.status_created_at_parse, D.CREATED_AT_SQL),
    (D.batch_sql_view, D.BATCH_VIEW_ROWS_SQL),
    (D.feed_landing_delay, D.LANDING_DELAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    path = os.path.join(data_dir, folder)
    assert_same(job(spark, path), duck(path), sql)


def _top_level_fields(schema: str):
    """Top-level member names of an OBJECT<...> schema string."""
    inner = schema[len("OBJECT<"):-1]
    names, depth, start = [], 0, 0
    for i, ch in enumerate(inner + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            part = inner[start:i].strip()
            if part:
                names.append(part.split(":")[0].strip().strip("`"))
            start = i + 1
    return set(names)


def test_inferred_schema_covers_every_member(spark, data_dir):
    import json

    path = os.path.join(data_dir, "sf0.01")
    got = {r["file_name"]: (r["objects"], _top_level_fields(r["schema"]))
           for r in D.json_schema_infer(spark, path).collect()}
    expected = {}
    for name, value in duck(path).sql("SELECT file_name, value FROM feed_lines").fetchall():
        try:
            obj = json.loads(value) if value is not None else None
        except ValueError:
            continue
        if isinstance(obj, dict):
            n, keys = expected.get(name, (0, set()))
            expected[name] = (n + 1, keys | set(obj))
    assert got == expected
