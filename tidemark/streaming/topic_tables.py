"""Typed tables of the messages of each topic, loaded as a stream.

A message is parsed once and stored in the folder of its topic. Messages that
are no JSON object are set aside with their position.
"""

from pyspark.sql import DataFrame, functions as F

from tidemark.functions.decode import utf8_text
from tidemark.functions.statuses import accept_repeated_names, is_object, parsed, typed_member
from tidemark.schemas import POSITION
from tidemark.sinks.storage import read_written
from tidemark.streaming import delivered
from tidemark.streaming.jobs import overwrite_batch, run

# Per topic the column that holds its messages, with the members and their types.
TOPICS = {
    "trips": ("trip", {"trip_id": "bigint", "bike_id": "string", "start_station": "string", "end_station": "string",
                       "start_time": "bigint", "duration_s": "bigint", "rider_type": "string"}),
    "station_status": ("report", {"station_id": "string", "bikes_available": "bigint", "docks_available": "bigint",
                                  "is_renting": "boolean", "reported_at": "bigint"}),
    "bike_alerts": ("alert", {"bike_id": "string", "station_id": "string", "alert": "string", "note": "string"}),
    "rebalancing": ("move", {"truck": "string", "from_station": "string", "to_station": "string", "bikes": "bigint"}),
}
JSON_KINDS = {"bigint": "integer", "string": "string", "boolean": "boolean"}
COLUMNS = ", ".join(f"{column} struct<{','.join(f'{name}:{kind}' for name, kind in members.items())}>"
                    for column, members in TOPICS.values())
STORED = f"partition int, offset bigint, timestamp timestamp, {COLUMNS}, readable boolean, topic string, batch bigint"


def typed_messages(log: DataFrame) -> DataFrame:
    """Position, timestamp and one typed column per topic; ``readable`` is false where the value is no JSON object.

    A member that is missing, null or of another JSON type is null by itself.
    """
    accept_repeated_names(log.sparkSession)
    rows = log.where(F.col("topic").isin(*TOPICS)).select(*POSITION, "timestamp", parsed(utf8_text(F.col("value"))).alias("_v"))
    v = F.col("_v")
    typed = [F.when((F.col("topic") == topic) & is_object(v), F.struct(
        *[typed_member(v, f"$.{name}", JSON_KINDS[kind], kind).alias(name) for name, kind in members.items()])).alias(column)
        for topic, (column, members) in TOPICS.items()]
    return rows.select(*POSITION, "timestamp", *typed, is_object(v).alias("readable"))


def load(stream: DataFrame, path: str, checkpoint: str, after_write=None) -> None:
    """Load everything that the stream has available, each message once; a retried micro-batch replaces its own rows."""
    positions = checkpoint.rstrip("/") + "-delivered"

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = delivered.not_delivered(batch, positions, batch_id)
        overwrite_batch(typed_messages(fresh).withColumn("batch", F.lit(batch_id)), path, "readable", "topic", "batch")
        stored = read_written(batch.sparkSession, path, STORED).where(F.col("batch") == batch_id)
        delivered.record(stored.select(*POSITION), positions, batch_id)
        if after_write is not None:
            after_write(batch_id)

    run(stream, each, checkpoint)


def read_all(spark, path: str) -> DataFrame:
    """The messages of all topics, each with its own column."""
    columns = [column for column, _ in TOPICS.values()]
    return read_written(spark, path, STORED).where("readable").select(*POSITION, "timestamp", *columns)


def read_topic(spark, path: str, topic: str) -> DataFrame:
    """One topic's table: a message's position and timestamp, and its members as columns."""
    return read_all(spark, path).where(F.col("topic") == topic).select("partition", "offset", "timestamp", f"{TOPICS[topic][0]}.*")


def set_aside(spark, path: str) -> DataFrame:
    """Positions of the messages that give no row."""
    return read_written(spark, path, STORED).where("NOT readable").select(*POSITION)
