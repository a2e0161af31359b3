"""Ledgered ingest: every micro-batch records its offset ranges, then its data.

One ``foreachBatch`` callback per micro-batch: the batch is persisted once,
its full snapshot of ranges (every known partition, idle ones with an empty
range at the previous position) is written to the ledger under the
consumer and the batch time, then the decoded messages are written, then a
ten-row preview is logged. Both writes replace the micro-batch's own
partition, so a retried batch (same batch time after a restart) leaves one copy.

The batch time is the micro-batch's own timestamp (``current_timestamp()``
is fixed per micro-batch and kept on retry). The ledger itself is the carried
state: a batch starts each partition where the consumer's previous recorded
batch ended, so the state survives restarts and lost executors.
"""

from pyspark.sql import DataFrame, functions as F

from tidemark.functions.batches import batch_time_ms
from tidemark.functions.decode import utf8_text
from tidemark.schemas import POSITION
from tidemark.sinks import ledger_table


BATCH_TS = "_batch_ts"


def stamp(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp to every row of a stream."""
    return stream.withColumn(BATCH_TS, F.unix_millis(F.current_timestamp()))


def previous_positions(spark, ledger_path: str, consumer: str, before_ms: int):
    """Ranges of the consumer's latest recorded batch before ``before_ms``, or None.

    The ledger is partitioned by consumer and batch, so the filters prune to
    one consumer's folders and then to the single latest batch before any
    file is read.
    """
    mine = ledger_table.read_consumer(spark, ledger_path, consumer).where(F.col("batch_time_ms") < F.lit(before_ms))
    last = mine.agg(F.max("batch_time_ms")).first()[0]
    if last is None:
        return None
    return mine.where(F.col("batch_time_ms") == F.lit(last)).select("topic", "partition", "until_offset")


def batch_ranges(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Full snapshot of one micro-batch: each partition from its previous end to
    1 + its largest offset in the batch (or an empty range when idle)."""
    act = rows.groupBy("topic", "partition").agg(F.min("offset").alias("_lo"), (F.max("offset") + 1).alias("_hi"))
    j = state.withColumnRenamed("until_offset", "_prev").join(act, ["topic", "partition"], "full")
    start = F.coalesce(F.col("_prev"), F.col("_lo"))
    return j.select("topic", "partition", start.alias("from_offset"),
                    F.greatest(start, F.coalesce(F.col("_hi"), start)).alias("until_offset"))


def decoded_rows(rows: DataFrame, interval_ms: int) -> DataFrame:
    return rows.select(*POSITION, utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"),
                       batch_time_ms(F.col("timestamp"), interval_ms).alias("batch_time_ms"),
                       F.col(BATCH_TS).alias("micro_batch_ms"))


def preview_text(rows: DataFrame, n: int = 10, order=("topic", "partition", "offset")) -> str:
    shown = rows.orderBy(*order).limit(n).collect()
    return "\n".join(f"{r['topic']}/{r['partition']}@{r['offset']}: {r['key']!r} {r['value']!r}" for r in shown)


STATE_SCHEMA = "topic string, partition int, until_offset bigint"


def ledgered_batch_writer(consumer: str, interval_ms: int, ledger_path: str, sink_path: str,
                          seeds: DataFrame = None, after_write=None, preview_rows: int = 10):
    """The ``foreachBatch`` callback of a ledgered ingest.

    A batch's ranges (one row per partition) are computed once and read to the
    driver, then written to the ledger from that copy, so the ledger write never
    reads the table it writes. Within one run the last batch's ends are kept
    as the next batch's starts; after a restart the state comes from the
    consumer's latest recorded batch before the retried one.
    """
    last = {}

    def state_before(spark, t, rows):
        if last.get("t") is not None and last["t"] < t:
            return spark.createDataFrame(last["ends"], STATE_SCHEMA)
        state = previous_positions(spark, ledger_path, consumer, t)
        if state is not None:
            return state
        if seeds is not None:
            return seeds
        return spark.createDataFrame([], STATE_SCHEMA)

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.distinct().persist()
        try:
            first = rows.select(BATCH_TS).first()
            if first is None:
                return
            t = first[0]
            ranges = batch_ranges(rows, state_before(spark, t, rows)).collect()
            entries = spark.createDataFrame(
                [(consumer, t, r["topic"], r["partition"], r["from_offset"], r["until_offset"]) for r in ranges],
                "consumer string, batch_time_ms bigint, topic string, partition int, "
                "from_offset bigint, until_offset bigint")
            ledger_table.write_batches(entries, ledger_path)
            data = decoded_rows(rows, interval_ms)
            (data.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("micro_batch_ms").parquet(sink_path))
            print(f"batch {batch_id} ({t}):\n{preview_text(data, preview_rows)}")
            if after_write is not None:
                after_write(batch_id)
            ledger_table.finish_batches(entries, ledger_path)
            last.update(t=t, ends=[(r["topic"], r["partition"], r["until_offset"]) for r in ranges])
        finally:
            rows.unpersist()

    return each


def run_available(stream: DataFrame, each, checkpoint: str) -> None:
    """Run a ``foreachBatch`` stream over everything available, then stop."""
    q = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
