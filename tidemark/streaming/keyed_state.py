"""The current state of a keyed topic: the latest value of every key, kept as a stream runs.

Each micro-batch writes the deciding message of every key it saw, removals
included. The largest offset decides, so neither the order of arrival nor a
repeated message changes the state. From time to time the changes so far are folded
into one published version, and later reads take only the changes after it.
"""

from pyspark.sql import DataFrame, functions as F

from tidemark.sinks import versions
from tidemark.sinks.storage import read_written
from tidemark.streaming.jobs import overwrite_batch, run

KEY = ["topic", "partition", "key"]
CHANGES = "topic string, partition int, key binary, offset bigint, timestamp timestamp, value binary, batch bigint"
# Micro-batches after which changes are folded.
FOLD_AFTER = 100


def deciding(messages: DataFrame) -> DataFrame:
    """Per key its message with the largest offset; a null value means that the key was removed."""
    latest = F.max(F.struct("offset", "timestamp", "value")).alias("m")
    return messages.where("key IS NOT NULL").groupBy(*KEY).agg(latest).select(*KEY, "m.*")


def keep_state(stream: DataFrame, path: str, checkpoint: str, after_write=None, fold_after: int = FOLD_AFTER) -> None:
    """Keep the state table at ``path`` up to date with everything that the stream has available.

    A restart with the same checkpoint goes on after the last micro-batch; a
    retried one replaces its own changes.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(deciding(batch).withColumn("batch", F.lit(batch_id).cast("bigint")), path + "/changes")
        if (batch_id + 1) % fold_after == 0:
            fold(batch.sparkSession, path, batch_id)
        if after_write is not None:
            after_write(batch_id)

    run(stream, each, checkpoint)


def _all(spark, path: str) -> DataFrame:
    """Deciding messages of all keys, removed ones included."""
    changes = read_written(spark, path + "/changes", CHANGES)
    try:
        folded = versions.read(spark, path + "/folded")
    except LookupError:
        return deciding(changes)
    through = folded.agg(F.max("through")).first()[0]
    return deciding(folded.drop("through").unionByName(changes.where(F.col("batch") > (-1 if through is None else through)).drop("batch")))


def fold(spark, path: str, through: int) -> None:
    """Publish the state after micro-batch ``through`` as one table. Removals stay in it, as older messages may still come."""
    versions.publish(_all(spark, path).withColumn("through", F.lit(through).cast("bigint")), path + "/folded")


def read_state(spark, path: str) -> DataFrame:
    """One row per key that has a state: its value, and the offset and timestamp of the message that set it."""
    return _all(spark, path).where("value IS NOT NULL").select(*KEY, "value", "offset", "timestamp")
