"""The offset ledger: current entries, packed lists, lookups and audits.

A ledger row records the half-open offset range ``[from_offset, until_offset)``
that one consumer's batch read from one partition. Retried batches write their
rows again with a later ``written_at``; the current ledger keeps the newest
write per (consumer, batch_time_ms, topic, partition).
"""

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions.batches import ms_to_timestamp
from tidemark.functions.starts import DIGITS
from tidemark.schemas import LEDGER_KEY



def current_ledger(ledger: DataFrame) -> DataFrame:
    """One row per ledger key: the latest write wins, exact repeats count once.

    ``writes`` is the number of distinct ``written_at`` values of the key. Ties
    on ``written_at`` resolve to the larger range, so the result is
    deterministic. Two partial-plus-final aggregations, no sort: the first
    folds the writes of one key and time, the second picks the newest.
    """
    per_write = (ledger.groupBy(*LEDGER_KEY, "written_at")
                 .agg(F.max(F.struct("from_offset", "until_offset")).alias("r")))
    newest = F.max(F.struct("written_at", "r.from_offset", "r.until_offset")).alias("w")
    return (per_write.groupBy(*LEDGER_KEY)
            .agg(newest, F.count("*").alias("writes"))
            .select(*LEDGER_KEY, "w.from_offset", "w.until_offset", "w.written_at", "writes"))


def batch_entries(current: DataFrame, consumer: str, batch_time_ms: int) -> DataFrame:
    """Current rows of one recorded batch (an exact key, never the nearest time)."""
    return current.where((F.col("consumer") == F.lit(consumer)) &
                         (F.col("batch_time_ms") == F.lit(int(batch_time_ms)).cast("bigint")))


def require_batch(current: DataFrame, consumer: str, batch_time_ms: int) -> DataFrame:
    """Rows of (consumer, batch); raises ``LookupError`` when it was never recorded."""
    rows = batch_entries(current, consumer, batch_time_ms)
    if rows.isEmpty():
        raise LookupError(f"no ledger entry for consumer {consumer!r} at batch {batch_time_ms}")
    return rows


def ranges_in_order(current: DataFrame) -> DataFrame:
    """Current rows with ``idx``: the zero-based rank within the batch by topic, then partition."""
    w = Window.partitionBy("consumer", "batch_time_ms").orderBy("topic", "partition")
    return current.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def pack_ranges(current: DataFrame) -> DataFrame:
    """One row per (consumer, batch): its ranges as one list ordered by topic then partition."""
    rng = F.struct("topic", "partition", "from_offset", "until_offset")
    return (current.groupBy("consumer", "batch_time_ms")
            .agg(F.array_sort(F.collect_set(rng)).alias("ranges")))


def unpack_ranges(packed: DataFrame) -> DataFrame:
    """One row per list element with its zero-based index (undoes :func:`pack_ranges`)."""
    return (packed.select("consumer", "batch_time_ms", F.posexplode("ranges").alias("idx", "r"))
            .select("consumer", "batch_time_ms", F.col("idx").cast("int").alias("idx"),
                    "r.topic", "r.partition", "r.from_offset", "r.until_offset"))


def nth_range(packed: DataFrame, n: int = 2) -> DataFrame:
    """The range at zero-based index ``n`` of every packed batch, null when shorter."""
    r = F.get(F.col("ranges"), int(n))
    return packed.select("consumer", "batch_time_ms", r.topic.alias("topic"), r.partition.alias("partition"),
                         r.from_offset.alias("from_offset"), r.until_offset.alias("until_offset"))


def positions_json(current: DataFrame) -> DataFrame:
    """Start positions of every batch as ``{"topic": {"partition": from_offset}}`` JSON.

    Topics and partitions come out in ascending order (partitions numerically),
    the form a log reader takes as its starting offsets.
    """
    per_topic = (current.groupBy("consumer", "batch_time_ms", "topic")
                 .agg(F.array_sort(F.collect_list(F.struct("partition", "from_offset"))).alias("p")))
    as_map = F.transform(
        F.col("t"), lambda t: F.struct(t.topic, F.map_from_entries(
            F.transform(t.p, lambda e: F.struct(e.partition.cast("string"), e.from_offset)))))
    return (per_topic.groupBy("consumer", "batch_time_ms")
            .agg(F.array_sort(F.collect_list(F.struct("topic", "p"))).alias("t"))
            .select("consumer", "batch_time_ms", F.to_json(F.map_from_entries(as_map)).alias("positions")))


def assigned_json(current: DataFrame) -> DataFrame:
    """The stored partitions of every batch as ``{"topic": [partition, ...]}`` JSON, in ascending order."""
    per_topic = (current.groupBy("consumer", "batch_time_ms", "topic")
                 .agg(F.array_sort(F.collect_set("partition")).alias("p")))
    topics = F.map_from_entries(F.array_sort(F.collect_list(F.struct("topic", "p"))))
    return per_topic.groupBy("consumer", "batch_time_ms").agg(F.to_json(topics).alias("assigned"))


def inspect_batches(current: DataFrame) -> DataFrame:
    """Per (consumer, batch): range count, idle ranges, span and the third range."""
    packed = pack_ranges(current).withColumnRenamed("ranges", "_list")
    third = F.get(F.col("_list"), 2)
    stats = (current.groupBy("consumer", "batch_time_ms")
             .agg(F.count("*").alias("ranges"),
                  F.count_if(F.col("from_offset") == F.col("until_offset")).alias("idle_ranges"),
                  F.sum(F.col("until_offset") - F.col("from_offset")).alias("span")))
    return (stats.join(packed, ["consumer", "batch_time_ms"])
            .select("consumer", "batch_time_ms", "ranges", "idle_ranges", "span",
                    third.topic.alias("third_topic"), third.partition.alias("third_partition"),
                    third.from_offset.alias("third_from"), third.until_offset.alias("third_until")))


def batch_times(ledger: DataFrame) -> DataFrame:
    """Each consumer's recorded batches with the key as a timestamp and back."""
    out = (ledger.groupBy("consumer", "batch_time_ms")
           .agg(F.count_distinct("topic", "partition").alias("partitions"))
           .withColumn("batch_end", ms_to_timestamp(F.col("batch_time_ms"))))
    return out.select("consumer", "batch_time_ms", "batch_end",
                      F.unix_millis("batch_end").alias("back_ms"), "partitions")


def resume_positions(current: DataFrame) -> DataFrame:
    """Per consumer and partition: the end of the range of its latest recorded batch."""
    last = F.max(F.struct("batch_time_ms", "until_offset")).alias("l")
    return (current.groupBy("consumer", "topic", "partition").agg(last)
            .select("consumer", "topic", "partition", F.col("l.batch_time_ms").alias("last_batch_ms"),
                    F.col("l.until_offset").alias("position")))


def audit_chain(current: DataFrame) -> DataFrame:
    """Places where consecutive recorded batches of a partition do not chain.

    'gap': offsets never recorded (from_offset above the previous until_offset);
    'overlap': offsets recorded twice. The window runs over ledger rows only,
    one consumer-partition at a time, never over messages.
    """
    w = Window.partitionBy("consumer", "topic", "partition").orderBy("batch_time_ms")
    prev = (current.withColumn("prev_batch_ms", F.lag("batch_time_ms").over(w))
            .withColumn("prev_until", F.lag("until_offset").over(w)))
    return (prev.where(F.col("prev_until").isNotNull() & (F.col("from_offset") != F.col("prev_until")))
            .select("consumer", "topic", "partition", "batch_time_ms", "prev_batch_ms", "prev_until",
                    "from_offset",
                    F.when(F.col("from_offset") > F.col("prev_until"), "gap").otherwise("overlap").alias("kind"),
                    (F.col("from_offset") - F.col("prev_until")).alias("missed")))


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Distinct (consumer, batch_time_ms) asked for by digit start arguments."""
    return (requests.where(F.col("start").rlike(DIGITS))
            .select("consumer", F.col("start").try_cast("bigint").alias("batch_time_ms"))
            .where(F.col("batch_time_ms").isNotNull()).distinct())


def lookup(current: DataFrame, pairs: DataFrame) -> DataFrame:
    """Current rows for a table of (consumer, batch_time_ms) pairs, exact keys only."""
    return current.join(pairs, ["consumer", "batch_time_ms"], "left_semi")


def index_in_order(df: DataFrame, col: str, name: str = "_i") -> DataFrame:
    """Number the distinct values of ``col`` 0, 1, 2, ... in ascending order.

    The values are range-partitioned and sorted across the cluster, and each
    partition numbers its rows after the counts of the partitions before it,
    so no single task or the driver holds the whole list.
    """
    values = df.select(col).distinct()
    spark = df.sparkSession
    ordered = values.orderBy(col).rdd.map(lambda r: r[0]).zipWithIndex()
    return spark.createDataFrame(ordered, f"{col} bigint, {name} bigint")


def fill_idle(current: DataFrame, partitions: DataFrame, consumer: str) -> DataFrame:
    """Complete one consumer's active-only ledger with its idle partitions.

    ``partitions`` holds (topic, partition, first_offset) of the log. Every
    batch of the consumer gets a row for every partition of the topics it
    recorded; missing rows are filled with an empty range at the end of the
    consumer's latest earlier row for that partition (or the partition's first
    offset). The consumer's batches are numbered in time order; each recorded
    row then fills the batch numbers up to the partition's next recorded row,
    and the numbers before a partition's first row get its first offset. The
    filled rows are generated by exploding number ranges, never by pairing
    every batch with every partition.
    """
    mine = current.where(F.col("consumer") == F.lit(consumer)).select(
        "batch_time_ms", "topic", "partition", "from_offset", "until_offset")
    parts = partitions.join(mine.select("topic").distinct(), "topic", "left_semi")
    indexed = index_in_order(mine, "batch_time_ms")
    n = indexed.agg(F.max("_i")).first()[0]
    if n is None:
        return mine.withColumn("filled", F.lit(False)).limit(0)
    n_batches = F.lit(n + 1).cast("bigint")

    rec = mine.join(parts.select("topic", "partition"), ["topic", "partition"], "left_semi").join(
        indexed, "batch_time_ms")
    nxt = F.lead("_i").over(Window.partitionBy("topic", "partition").orderBy("_i"))
    rec = rec.withColumn("_next", F.coalesce(nxt, n_batches))

    def span(lo, hi):
        return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))

    after = rec.select("topic", "partition", F.col("until_offset").alias("_carry"),
                       F.explode(span(F.col("_i") + 1, F.col("_next") - 1)).alias("_i"))
    first = rec.groupBy("topic", "partition").agg(F.min("_i").alias("_first"))
    before = (parts.join(first, ["topic", "partition"], "left")
              .select("topic", "partition", F.col("first_offset").alias("_carry"),
                      F.explode(span(F.lit(0).cast("bigint"), F.coalesce("_first", n_batches) - 1)).alias("_i")))
    filled = (after.unionByName(before).join(indexed, "_i")
              .select("batch_time_ms", "topic", "partition", F.col("_carry").alias("from_offset"),
                      F.col("_carry").alias("until_offset"), F.lit(True).alias("filled")))
    kept = rec.select("batch_time_ms", "topic", "partition", "from_offset", "until_offset",
                      F.lit(False).alias("filled"))
    return kept.unionByName(filled)
