"""Declared schemas of the message log, the offset ledger and the status table."""

from pyspark.sql import types as T

# Columns of a partitioned message log, as Spark's Kafka source delivers them.
LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The column by which an archive of the log is partitioned within a topic, and the offsets that share a folder.
OFFSET_RANGE, OFFSETS_PER_RANGE = "offset_range", 1_000_000

# One stored ledger row: the half-open range [from_offset, until_offset) that a
# consumer's batch read from one partition, and when the row was written.
LEDGER_SCHEMA = T.StructType([
    T.StructField("consumer", T.StringType()),
    T.StructField("batch_time_ms", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

LEDGER_KEY = ["consumer", "batch_time_ms", "topic", "partition"]
POSITION = ["topic", "partition", "offset"]

RANGE_STRUCT = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
])

USER_STRUCT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screenName", T.StringType()),
    T.StructField("lang", T.StringType()),
])

# The five status fields the status table stores, in table order.
STATUS_FIELDS = ["createdAt", "user", "text", "retweetCount", "id"]
# The same table as first released, before the status id was added.
STATUS_FIELDS_V1 = ["createdAt", "user", "text", "retweetCount"]

STATUS_TABLE_SCHEMA = T.StructType([
    T.StructField("createdAt", T.StringType()),
    T.StructField("user", USER_STRUCT),
    T.StructField("text", T.StringType()),
    T.StructField("retweetCount", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("value", T.StringType()),
])
