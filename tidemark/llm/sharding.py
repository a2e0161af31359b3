"""Splits documents into shards of bounded bytes by extendible hashing.

The leading bits of a key's hash name its bucket. A directory maps those bits
to shards: only a bucket over the limit is split on another bit, so sizes stay
near the limit whatever the documents' lengths, and the shard of a key is found
from its hash alone.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.staging import staged

BITS = 62
# Bits by which the directory grows at a time, below the depth where average buckets fit.
STEP = 6


def prefix(hash_: str, depth: str) -> Column:
    """The leading ``depth`` of a hash's BITS bits."""
    return F.expr(f"shiftright({hash_}, {BITS} - ({depth}))")


def _directory(rows: DataFrame, start: int, depth: int, limit: int) -> DataFrame:
    """(leaf, depth, fits): for each used prefix of ``depth`` bits the fewest bits, at least ``start``, whose
    bucket fits the limit or has one hash only; fits is false where even ``depth`` bits leave too much."""
    leaves = rows.groupBy(prefix("h", str(depth)).alias("leaf")).agg(
        F.sum("b").alias("b"), F.min("h").alias("low"), F.max("h").alias("high"))
    paths = leaves.select("leaf", "b", "low", "high", F.explode(F.sequence(F.lit(start), F.lit(depth))).alias("d"))
    paths = paths.withColumn("bucket", F.expr(f"shiftright(leaf, {depth} - d)"))
    sizes = paths.groupBy("d", "bucket").agg(F.sum("b").alias("size"), F.min("low").alias("low"), F.max("high").alias("high"))
    sizes = sizes.where((F.col("size") <= limit) | (F.col("low") == F.col("high"))).select("d", "bucket")
    fewest = paths.join(sizes, ["d", "bucket"]).groupBy("leaf").agg(F.min("d").alias("depth"))
    return leaves.join(fewest, "leaf", "left").select("leaf", F.coalesce("depth", F.lit(depth)).alias("depth"),
                                                      F.col("depth").isNotNull().alias("fits"))


def shard_documents(docs: DataFrame, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, n_bytes, its shard (leading hash bits as text), shard_bytes and shard_documents.

    A shard holds at most ``limit`` bytes of UTF-8 text. It holds more only if
    a single document does, or rows with the same key together do: bits cannot
    part those. A null text has no bytes; null keys hash alike. An empty table
    gives no row.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1 byte: {limit}")
    hash_ = F.xxhash64(docs[key]).bitwiseAND(F.lit((1 << BITS) - 1))
    rows = staged(docs.select(docs[key].alias("k"), hash_.alias("h"),
                              F.coalesce(F.octet_length(docs[text]), F.lit(0)).cast("bigint").alias("b")), "hashed-sizes")
    total = rows.agg(F.sum("b")).first()[0] or 0
    start, depth, open_, done = 0, min(BITS, (total // limit).bit_length() + STEP), rows, []
    while True:
        directory = staged(_directory(open_, start, depth, limit), "shard-directory")
        placed = open_.join(directory, prefix("h", str(depth)) == directory["leaf"])
        if depth == BITS or directory.where("NOT fits").isEmpty():
            done.append(placed)
            break
        done.append(placed.where("fits"))
        open_ = staged(placed.where("NOT fits").select("k", "h", "b"), "oversized-buckets")
        start, depth = depth, min(BITS, depth + STEP)
    rows = reduce(DataFrame.unionAll, [
        part.select("k", "b", F.lpad(F.bin(prefix("h", "depth")), F.col("depth"), F.lit("0")).alias("shard"))
        for part in done])
    sizes = rows.groupBy("shard").agg(F.sum("b").alias("shard_bytes"), F.count("*").alias("shard_documents"))
    return rows.join(sizes, "shard").select(F.col("k").alias(key), F.col("b").alias("n_bytes"), "shard", "shard_bytes",
                                            "shard_documents")
