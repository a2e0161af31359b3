"""Compare a Spark result with rows produced by DuckDB, as unordered bags."""

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = ["topic_log", "offset_ledger", "feed_lines", "status_archive", "restart_requests"]
JSON_COLUMNS = {"positions", "assigned", "json"}


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 9)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, int):
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(names, rows):
    out = []
    for r in rows:
        vals = []
        for name, v in zip(names, r):
            if name in JSON_COLUMNS and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(norm(v))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def spark_rows(df):
    return df.columns, rows_of(df.columns, df.collect())


def duck_rows(con, sql):
    rel = con.sql(sql)
    names = [c for c in rel.columns]
    return names, rows_of(names, rel.fetchall())


def assert_same(df, con, sql, max_show=5):
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duck_rows(con, sql)
    assert s_names == d_names, (s_names, d_names)
    if s_rows != d_rows:
        only_s = [r for r in s_rows if r not in set(d_rows)][:max_show]
        only_d = [r for r in d_rows if r not in set(s_rows)][:max_show]
        raise AssertionError(f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows;\n"
                             f"only spark: {only_s}\nonly duckdb: {only_d}")
