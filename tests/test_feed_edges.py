"""Status lines with every kind of defect, parsed, quarantined and re-encoded.

All lines here are made up for the test.
"""

import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators import feed as D

LINES = [
    (1, '{"createdAt":"Mar 4, 2026 3:05:09 PM","id":768912345678901249,"text":"a \\u00e9 #Commute!",'
        '"source":"app","retweetCount":3,"user":{"lang":"en","id":7,"screenName":"x"},'
        '"hashtagEntities":[{"text":"Commute"}]}'),
    (2, "{}"),
    (3, "{bad"),
    (4, '{"id":"x","text":"k"}'),
    (5, ""),
    (6, None),
    (7, "   "),
    (8, "[1,2]"),
    (9, "null"),
    (10, '{"id":1.5,"retweetCount":null,"user":5}'),
    (11, '{"text":12,"user":{"screenName":["a"],"id":"9"}}'),
    (12, '{"createdAt":"2026-03-04T15:05:09Z","id":99999999999999999999}'),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, "f", v) for i, v in LINES], "line_id long, file_name string, value string") \
        .withColumn("landed_at", F.current_timestamp())


def test_parse(lines):
    rows = {r["line_id"]: r for r in D.parse_statuses(lines).collect()}
    assert sorted(rows) == [1, 2, 4, 10, 11, 12]
    assert rows[1]["id"] == 768912345678901249
    assert rows[1]["user"].asDict() == {"id": 7, "screenName": "x", "lang": "en"}
    assert rows[1]["hashtags"] == ["Commute"] and rows[1]["corrupt"] is False
    assert rows[2]["corrupt"] is False and rows[2]["id"] is None
    assert rows[4]["id"] is None and rows[4]["text"] == "k" and rows[4]["corrupt"] is True
    assert rows[10]["id"] is None and rows[10]["user"] is None and rows[10]["corrupt"] is True
    assert rows[11]["text"] is None and rows[11]["user"].asDict() == {"id": None, "screenName": None, "lang": None}
    assert rows[12]["id"] is None and rows[12]["corrupt"] is True


def test_quarantine_reasons(lines):
    got = {r["line_id"]: r["reason"] for r in D.quarantine(lines).collect()}
    assert got == {3: "malformed", 4: "type_mismatch", 5: "blank", 6: "blank", 7: "blank", 8: "not_object",
                   9: "not_object", 10: "type_mismatch", 11: "type_mismatch", 12: "type_mismatch"}


def test_encode_round_trip(lines):
    parsed = D.parse_statuses(lines)
    encoded = {r["line_id"]: r["json"] for r in D.encode_json(parsed).collect()}
    assert json.loads(encoded[2]) == {}
    assert json.loads(encoded[1])["id"] == 768912345678901249
    assert "retweetCount" not in json.loads(encoded[10])
    fields = D.PARSED_FIELDS
    schema = parsed.select(*fields).schema
    back = D.encode_json(parsed).select("line_id", F.from_json("json", schema).alias("r")).select("line_id", "r.*")
    assert back.exceptAll(parsed.select("line_id", *fields)).isEmpty()
    assert parsed.select("line_id", *fields).exceptAll(back).isEmpty()


def test_keywords_match_whole_words_ignoring_case(lines, spark):
    assert [r["line_id"] for r in D.keyword_filter(lines, ["commute"]).collect()] == [1]
    assert D.keyword_filter(lines, ["comm"]).count() == 0
    # made-up lines: full case folding makes these equal
    folded = spark.createDataFrame([(1, "f", '{"text":"Broken STRASSE sign"}'), (2, "f", '{"text":"die Straße."}')],
                                   "line_id long, file_name string, value string")
    assert sorted(r["line_id"] for r in D.keyword_filter(folded, ["straße"]).collect()) == [1, 2]


def test_created_at_forms(lines):
    got = {r["line_id"]: (r["form"], r["created_at"]) for r in D.created_at(lines).collect()}
    assert got[1][0] == "us" and got[12][0] == "iso"
    assert got[1][1] == got[12][1]


def test_schema_inference_widens(spark):
    # made-up lines whose id kinds disagree
    df = spark.createDataFrame([(1, "f", '{"id":1,"t":"a"}'), (2, "f", '{"id":"x"}')],
                               "line_id long, file_name string, value string")
    row = D.schema_per_batch(df).first()
    assert row["objects"] == 2 and "id" in row["schema"] and "t" in row["schema"]
