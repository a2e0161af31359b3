"""Message counts against offset positions, without per-partition hot spots.

Many reports ask how many distinct messages of a partition lie below some
offset (a ledger range start, a consumer position). One log partition may hold
a third of all messages, so nothing here groups or sorts a whole partition in
one task. Offsets are cut into fixed chunks: per-chunk counts give the
messages of all earlier chunks (a window over chunk totals, not messages), and
only the position's own chunk is counted message by message, with the
positions sorted in among the messages of that chunk.
"""

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.operators.chunks import CHUNK, chunk_of, chunked_messages
from tidemark.sinks.storage import shared_base

__all__ = ["CHUNK", "count_below"]


def count_below(msgs: DataFrame, positions: DataFrame, pos_col, with_rest: bool = False) -> DataFrame:
    """Add ``below`` (messages of the partition with offset < position) and
    ``total`` (all messages of the partition) to every row of ``positions``.

    ``msgs`` holds (topic, partition, offset), repeats allowed; ``positions``
    holds topic, partition and the position column(s) plus any other columns,
    kept as they are. With a list of position columns, all are counted in the
    same pass over the messages and the counts come out as ``below_<column>``.
    With a single one, ``with_rest`` adds ``rest``: the messages at or above the
    position, counted from the other end and not as a difference.
    """
    cols = [pos_col] if isinstance(pos_col, str) else list(pos_col)
    shared_base(positions.sparkSession)
    keep = positions.columns
    row = F.struct(*keep).alias("_row")
    pos = None
    for k, c in enumerate(cols):
        one = positions.select("topic", "partition", F.col(c).cast("bigint").alias("_o"), F.lit(k).alias("_k"), row)
        pos = one if pos is None else pos.unionByName(one)
    # Positions are read three times below; they are materialised once in the
    # shared checkpoint folder (one row per position, never the messages).
    pos = pos.withColumn("_c", chunk_of(F.col("_o"))).checkpoint(eager=True)
    m = chunked_messages(msgs).select("topic", "partition", "_c", F.col("offset").alias("_o"))

    # Chunk totals, with every chunk that holds a position present (count 0 if
    # empty). Counting ``_o`` keeps the same columns as the per-message branch,
    # so both reuse one shuffle of the messages.
    chunk_n = m.groupBy("topic", "partition", "_c").agg(F.count("_o").alias("_n"))
    marked = pos.select("topic", "partition", "_c").distinct().withColumn("_n", F.lit(0).cast("bigint"))
    chunks = chunk_n.unionByName(marked).groupBy("topic", "partition", "_c").agg(F.sum("_n").alias("_n"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    # Counts from the other end run over the reverse order, so that each row is added once.
    later = Window.partitionBy("topic", "partition").orderBy(F.desc("_c")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("topic", "partition")
    chunks = chunks.select("topic", "partition", "_c",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before_chunk"),
                           F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_after_chunk"),
                           F.sum("_n").over(whole).alias("total"))

    # Inside a marked chunk: positions sorted in among messages; a position sorts
    # before a message at the same offset, so its running count is "offset < pos".
    in_marked = m.join(marked.select("topic", "partition", "_c"), ["topic", "partition", "_c"], "left_semi")
    mk = pos.select("topic", "partition", "_c", "_o", F.lit(0).alias("_w"), "_k", "_row")
    ms = in_marked.select("topic", "partition", "_c", "_o", F.lit(1).alias("_w"), F.lit(None).cast("int").alias("_k"),
                          F.lit(None).cast(mk.schema["_row"].dataType).alias("_row"))
    run = (Window.partitionBy("topic", "partition", "_c").orderBy("_o", "_w")
           .rowsBetween(Window.unboundedPreceding, 0))
    onward = (Window.partitionBy("topic", "partition", "_c").orderBy(F.desc("_o"), F.desc("_w"))
              .rowsBetween(Window.unboundedPreceding, 0))
    inner = (mk.unionByName(ms).withColumns({"_in_chunk": F.sum("_w").over(run), "_onward": F.sum("_w").over(onward)})
             .where(F.col("_w") == 0))
    out = inner.join(chunks, ["topic", "partition", "_c"], "left").select(
        "_row", "_k", (F.coalesce("_before_chunk", F.lit(0)) + F.col("_in_chunk")).cast("bigint").alias("below"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        (F.coalesce("_after_chunk", F.lit(0)) + F.col("_onward")).cast("bigint").alias("rest"))
    if len(cols) == 1:
        return out.select("_row.*", "below", "total", *["rest"] * with_rest)
    per_row = out.groupBy("_row").agg(
        *[F.max(F.when(F.col("_k") == k, F.col("below"))).alias(f"below_{c}") for k, c in enumerate(cols)],
        F.max("total").alias("total"))
    return per_row.select("_row.*", *[f"below_{c}" for c in cols], "total")
