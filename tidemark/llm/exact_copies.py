"""Finds texts that are equal apart from white space, and the row of each that stays.

Fingerprints are counted first, in merged quotient filters. Only texts whose
fingerprint occurs more than once are compared, byte by byte, so a corpus
without copies moves no text at all.
"""

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.llm.quotient_filter import repeated_fingerprints
from tidemark.llm.staging import staged


def normalized(text: Column) -> Column:
    """A text with one space for every run of ASCII white space; null counts as empty."""
    # A single space stays as it is, so it is no match.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][\t-\r ]*| [\t-\r ]+", " ")


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: key, keep_id, group_size, kept and text_sha256 (of the normalized text).

    Of equal texts the row with the smallest key stays, which is ``keep_id``. Of
    rows that repeat this key on the same text, one stays. A row with a null key
    stays only if no equal text has a key. An empty table gives no row.
    """
    texts = docs.select(docs[key].alias("k"), normalized(docs[text]).alias("t"))
    texts = texts.select("k", "t", F.xxhash64("t").alias("fingerprint"))
    rows = staged(texts.select("k", "fingerprint", F.sha2("t", 256).alias("sha"),
                               F.monotonically_increasing_id().alias("row")), "text-fingerprints")
    repeated = staged(repeated_fingerprints(rows, "fingerprint").select("fingerprint"), "repeated-fingerprints")

    # Grouping by the text itself compares every byte. Tasks count their own copies before any text moves.
    groups = texts.join(repeated, "fingerprint", "left_semi").groupBy("t").agg(
        F.min("k").alias("keep"), F.count("*").alias("n")).where("n > 1")
    groups = groups.select(F.xxhash64("t").alias("fingerprint"), F.sha2("t", 256).alias("sha"), "keep", "n")
    same_key = rows.join(repeated, "fingerprint", "left_semi").groupBy("fingerprint", "sha", "k").agg(
        F.min("row").alias("first"), F.count("*").alias("m")).where("m > 1").drop("m")
    groups = staged(groups.alias("g").join(same_key.alias("s"), (F.col("g.fingerprint") == F.col("s.fingerprint"))
                                           & (F.col("g.sha") == F.col("s.sha")) & F.col("keep").eqNullSafe(F.col("s.k")), "left")
                    .select("g.*", "first"), "equal-texts")

    stays = F.col("n").isNull() | (F.col("k").eqNullSafe(F.col("keep")) & (F.col("first").isNull() | (F.col("first") == F.col("row"))))
    return rows.join(groups, ["fingerprint", "sha"], "left").select(
        F.col("k").alias(key), F.when(F.col("n").isNull(), F.col("k")).otherwise(F.col("keep")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"), stays.alias("kept"), F.col("sha").alias("text_sha256"))
