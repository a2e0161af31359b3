"""Named jobs over the tables ``documents``, ``labels``, ``pages`` and ``embeddings`` of a folder."""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.llm import (exact_copies, jaccard, lengths, licenses, mixing, neighbours, packing, quality, sharding, url_rules,
                          warc, whitening)
from tidemark.llm.staging import staged
from tidemark.sinks.storage import job_folder

# A BPE vocabulary that splits texts at white space.
TOKENIZER = "word_bpe_49k.json"
# Share of the tokens that each domain gets in the mix.
WEIGHTS = {"good": 0.9, "poor": 0.1, "toxic": 0.0}
SHARD_BYTES = 128 << 20


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def domain_labels(labels: DataFrame) -> DataFrame:
    """doc_id and domain: toxic, else poor or good by the quality label."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.where("doc_id IS NOT NULL").select("doc_id", domain.alias("domain"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What a context limit of every occurring document length means for the corpus."""
    return lengths.suffix_sums(staged(lengths.length_histogram(_table(spark, folder, "documents"), tokenizer_path()),
                                      "length-histogram"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is expected in a mix with the target weights."""
    return mixing.mixed_rates(_table(spark, folder, "documents"), domain_labels(_table(spark, folder, "labels")),
                              WEIGHTS, tokenizer_path())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it passes the thresholds of its language and source."""
    docs = _table(spark, folder, "documents")
    counts = staged(quality.with_counts(docs.select("doc_id", "lang", "source", "text"), "text"), "document-counts")
    return quality.judged(counts, quality.thresholds(counts)).select(
        "doc_id", *quality.COUNTS[:5], "base_failed", "kept", "exceeded")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule or pattern behind it."""
    return url_rules.judge_urls(_table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with at most SHARD_BYTES of text in each."""
    return sharding.shard_documents(_table(spark, folder, "documents"), SHARD_BYTES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by cosine."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    return piece_digests(packing.pack(_table(spark, folder, "documents"), tokenizer_path()))


def piece_digests(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "sequence_tokens")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC archives and read back: size and digest of each payload, and what repeats what."""
    archives = job_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    number = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("bigint")
    return warc.read_archives(spark, archives).select(
        number("id").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return jaccard.similar_groups(_table(spark, folder, "documents"), size=3, percent=90)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every vector, and how exact they are."""
    rows = whitening.whiten(_table(spark, folder, "embeddings"), components=32)
    return rows.select("*", F.posexplode("whitened").alias("i", "value")).select(
        "vec_id", (F.col("i") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", F.col("i")).alias("explained"), "identity_error")


def exact_copies_marked(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays of the documents whose texts are equal apart from white space."""
    return exact_copies.mark_copies(_table(spark, folder, "documents"))
