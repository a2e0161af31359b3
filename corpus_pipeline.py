"""Prepares a corpus for training: quality rules, near-duplicates, mixing, packing.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes
each result as Parquet and reads it again as the next stage's documents. All
stages but the last keep the columns of the documents.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import jaccard, jobs, mixing, packing, quality
from tidemark.llm.marks import likely, unlikely
from tidemark.llm.staging import staged

# The mix takes good documents only. What earlier stages left of poor ones counts as good where it looks so.
WEIGHTS = {"good": 1.0}


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents within the quality thresholds of their language and source."""
    return quality.good_documents(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of texts sharing 80 % of their five-word shingles.

    It is the row with the smallest id, then the smallest hash of its text. A
    row that repeats both is a copy, too; an id on two texts names two rows.
    Rows without an id stay.
    """
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    rows = docs.select(row.alias("row"), "text", F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    groups = staged(jaccard.similar_groups(rows, size=5, percent=80, key="row"), "similar-rows")
    copies = groups.where("component_id <> row").select("row").distinct()
    repeated = groups.where("component_id = row").groupBy("row").agg(F.count("*").alias("n")).where("n > 1")
    repeated = staged(repeated.select("row"), "repeated-rows")
    left_out = staged(copies.unionAll(repeated), "near-copies")
    # Most texts stay, so only those that may be left out move for the comparison of rows.
    single = unlikely(rows, "row", left_out).unionAll(likely(rows, "row", left_out).join(left_out, "row", "left_anti"))
    first = likely(rows, "row", repeated).join(repeated, "row", "left_semi").dropDuplicates(["row"])
    return single.unionAll(first).select("document.*")


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their domains ask for."""
    labels = jobs.domain_labels(spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return mixing.mix(docs, mixing.mixed_rates(docs, labels, WEIGHTS, jobs.tokenizer_path()))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents, with their tokens, in sequences of 2048 tokens."""
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_similar),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
