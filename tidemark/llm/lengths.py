"""Exact token counts: a histogram of encoded document lengths and its suffix sums.

Documents are reduced to one row per distinct length where they are read. From
the suffix sums, every question about a context limit is a lookup: how many
documents fit, how many tokens stay when longer ones are truncated, and which
length a share of the documents stays under.
"""

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.llm.batches import map_texts
from tidemark.llm.tokens import tokenizer

# Lengths per band: sums run within a band, then over the few band totals.
BAND = 1024


def length_histogram(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Documents of every encoded length, end token included: (n_tokens, documents).

    ``path`` is the tokenizer file. A null text counts as empty; an empty table gives no row.
    """
    lengths = map_texts(docs.select(docs[text].alias("t")), "t", lambda texts: {"n_tokens": tokenizer(path).counts(texts) + 1},
                        "n_tokens bigint")
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def suffix_sums(histogram: DataFrame) -> DataFrame:
    """What a context limit of each occurring length means for the whole corpus.

    Per length: ``longer`` documents and their ``longer_tokens``, ``tokens_kept``
    when every document is cut to the limit, ``fits_share`` of the documents
    that need no cut, and the totals. Between two occurring lengths nothing
    but ``tokens_kept`` changes, by ``longer`` tokens a step.
    """
    rows = histogram.select("n_tokens", "documents", (F.col("n_tokens") * F.col("documents")).alias("_t"),
                            F.floor(F.col("n_tokens") / BAND).alias("_band"))
    after = Window.orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = rows.groupBy("_band").agg(F.sum("documents").alias("_d"), F.sum("_t").alias("_bt"))
    zero = lambda total: F.coalesce(total, F.lit(0).cast("bigint"))
    bands = bands.select("_band", zero(F.sum("_d").over(after)).alias("_d_after"),
                         zero(F.sum("_bt").over(after)).alias("_t_after"),
                         F.sum("_d").over(every).alias("all_documents"), F.sum("_bt").over(every).alias("all_tokens"))
    inside = Window.partitionBy("_band").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("_d_after") + zero(F.sum("documents").over(inside))
    longer_tokens = F.col("_t_after") + zero(F.sum("_t").over(inside))
    return (rows.join(bands, "_band")
            .select("n_tokens", "documents", longer.alias("longer"), longer_tokens.alias("longer_tokens"),
                    "all_documents", "all_tokens")
            .select("n_tokens", "documents", "longer", "longer_tokens",
                    (F.col("all_tokens") - F.col("longer_tokens") + F.col("n_tokens") * F.col("longer"))
                    .alias("tokens_kept"),
                    (1 - F.col("longer") / F.col("all_documents")).alias("fits_share"),
                    "all_documents", "all_tokens"))


def at_limit(sums: DataFrame, limit: int) -> DataFrame:
    """One row for any context limit, occurring or not: documents that fit, longer ones, tokens kept."""
    over = F.col("n_tokens") > limit
    count = lambda column: F.coalesce(F.sum(F.when(over, column)), F.lit(0).cast("bigint"))
    tokens = F.col("n_tokens") * F.col("documents")
    return sums.agg(F.coalesce(F.sum(F.when(~over, F.col("documents"))), F.lit(0).cast("bigint")).alias("fits"),
                    count(F.col("documents")).alias("longer"),
                    F.coalesce(F.sum(F.when(over, F.col("documents") * limit).otherwise(tokens)),
                               F.lit(0).cast("bigint")).alias("tokens_kept"))


def quantile(sums: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents stay within; null without documents."""
    return sums.where(F.col("fits_share") >= share).agg(F.min("n_tokens").alias("n_tokens"))
