"""Offset chunks: the unit of work for ordered scans over one log partition.

Offsets of a partition are cut into fixed chunks of CHUNK offsets. Work that
needs offset order (running maxima, gaps, counts below a position) runs per
(topic, partition, chunk), so one hot partition spreads over many tasks.
Messages are shuffled once by (topic, partition, chunk); de-duplication by
position and every per-chunk window then reuse that partitioning, because a
chunk is a function of the offset.
"""

from pyspark.sql import DataFrame, functions as F

from tidemark.schemas import POSITION

# Offsets per chunk: the most messages one task orders at a time.
CHUNK = 1 << 16
CHUNK_KEY = ["topic", "partition", "_c"]


def chunk_of(offset):
    return ((offset - F.pmod(offset, F.lit(CHUNK))) / F.lit(CHUNK)).cast("bigint")


def chunked_messages(log: DataFrame, *cols: str) -> DataFrame:
    """Distinct messages with their chunk ``_c``, hash-partitioned by
    (topic, partition, _c) so that per-chunk operators need no further shuffle."""
    keep = POSITION + [c for c in cols if c not in POSITION]
    return (log.select(*keep).withColumn("_c", chunk_of(F.col("offset")))
            .repartition(*CHUNK_KEY)
            .dropDuplicates(CHUNK_KEY + ["offset"]))
