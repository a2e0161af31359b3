"""Loads into the status table that survive failures, table versions, and schemas inferred from the feed."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F, types as T

from tests.compare import assert_same, duck
from tidemark.operators import feed
from tidemark.plans import feed_jobs, table_jobs
from tidemark.schemas import FEED_LINE_SCHEMA
from tidemark.sinks import versions
from tidemark.sinks.storage import job_folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(table_jobs.status_table_compact, table_jobs.COMPACTED_STATUSES_SQL),
                                     (feed_jobs.trending_hashtags, feed_jobs.TRENDING_HASHTAGS_SQL)])
def test_matches_sql(spark, data_dir, folder, job, sql):
    path = os.path.join(data_dir, folder)
    assert_same(job(spark, path), duck(path), sql)


def test_a_failed_version_leaves_the_table_as_it_was(spark):
    path = job_folder(spark, "versions")
    with pytest.raises(LookupError):
        versions.read(spark, path)
    versions.publish(spark.range(3), path)
    broken = versions.read(spark, path).select(F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("made-up failure"))).alias("id"))
    with pytest.raises(Exception, match="made-up failure"):
        versions.publish(broken, path)
    assert versions.read(spark, path).count() == 3
    versions.publish(versions.read(spark, path).where("id > 0"), path)
    assert sorted(r.id for r in versions.read(spark, path).collect()) == [1, 2]


def without_nulls(value):
    if isinstance(value, dict):
        return {k: without_nulls(v) for k, v in value.items() if v is not None}
    return [without_nulls(v) for v in value] if isinstance(value, list) else value


def pruned(value):
    """Without empty objects and lists, which a schema may leave out."""
    if isinstance(value, dict):
        return {k: p for k, v in value.items() if (p := pruned(v)) not in ({}, [])}
    return [pruned(v) for v in value] if isinstance(value, list) else value


def test_all_fields_keep_every_value(spark, tmp_path):
    lines = ['{"id":9007199254740993,"user":{"a b":1,"n":null},"tags":[{"t":"x"},{"t":null,"u":2}],"OBJECT<x":1.5}',
             '{"id":"17","user":{"a b":2,"VARIANT":true},"mix":{"deep":[1]},"OBJECT<x":2}', '{"mix":"plain","none":null,"e":{},"l":[]}', "{}",
             '{"id":12}', "[1]", "junk", None, "", '{"mix":3}']
    frame = spark.createDataFrame([(i, None, "f", v) for i, v in enumerate(lines)], FEED_LINE_SCHEMA)
    frame.coalesce(1).write.parquet(str(tmp_path / "feed_lines.parquet"))
    got = {r.line_id: pruned(json.loads(r.record)) for r in table_jobs.feed_all_fields_load(spark, str(tmp_path)).collect()}
    assert got == {0: {"id": "9007199254740993", "user": {"a b": 1}, "tags": [{"t": "x"}, {"u": 2}], "OBJECT<x": 1.5},
                   1: {"id": "17", "user": {"a b": 2, "VARIANT": True}, "mix": '{"deep":[1]}', "OBJECT<x": 2}, 2: {"mix": "plain"},
                   3: {}, 4: {"id": "12"}, 9: {"mix": "3"}}
    schema = feed.schema_of_lines(frame)
    assert schema["id"].dataType == T.StringType() and schema["user"].dataType["a b"].dataType == T.LongType()
    assert feed.schema_of_lines(frame.where("value = '{}'")) == T.StructType()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_fields_of_the_feed(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got = {r.line_id: pruned(json.loads(r.record)) for r in table_jobs.feed_all_fields_load(spark, path).collect()}
    plain = {}
    for r in spark.read.parquet(f"{path}/feed_lines.parquet").collect():
        try:
            value = json.loads(r.value or "")
        except ValueError:
            continue
        if isinstance(value, dict):
            plain[r.line_id] = without_nulls(value)
    texts = {k for v in plain.values() for k, x in v.items() if isinstance(x, str)}
    for value in plain.values():
        for k in texts & set(value):
            value[k] = value[k] if isinstance(value[k], str) else json.dumps(value[k])
    assert got == {k: pruned(v) for k, v in plain.items()}


def test_inferred_schema_of_each_file_is_usable(spark, data_dir):
    row = feed_jobs.json_schema_infer(spark, os.path.join(data_dir, "odd")).orderBy(F.desc("objects")).first()
    assert isinstance(T.DataType.fromDDL(row.schema), T.StructType)


def test_dates_have_exactly_one_of_two_forms(spark):
    texts = ["Mar 4, 2026 3:05:09 PM", "2026-03-04T15:05:09Z", "mar 4, 2026 3:05:09 pm", "2026-03-04t15:05:09z", " Mar 4, 2026 3:05:09 PM",
             "Mar 4, 2026 3:05:09 PM\n", "Feb 30, 2026 3:05:09 PM", "2026-03-04T15:05:09Z ", ""]
    lines = spark.createDataFrame([(i, json.dumps({"createdAt": t})) for i, t in enumerate(texts)], "line_id bigint, value string")
    got = {r.line_id: (r.created_at is not None, r.form) for r in feed.created_at(lines).collect()}
    assert got == {i: (i < 2, ["us", "iso"][i] if i < 2 else None) for i in range(len(texts))}
