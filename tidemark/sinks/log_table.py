"""The clean log archive and the replay sink, both keyed by log position."""

from pyspark.sql import DataFrame, functions as F, types as T

from tidemark.schemas import LOG_SCHEMA, OFFSET_RANGE, OFFSETS_PER_RANGE, POSITION

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def read_declared(spark, path: str) -> DataFrame:
    """Read a stored log with its declared seven-column schema; nothing is inferred."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def invalid_reason(df: DataFrame):
    """Why a row cannot be stored, or null."""
    return (F.when(F.col("topic").isNull() | F.col("partition").isNull() | F.col("offset").isNull()
                   | F.col("timestamp").isNull(), F.lit("missing_position"))
            .when((F.col("partition") < 0) | (F.col("offset") < 0), F.lit("negative_position"))
            .when(~F.coalesce(F.col("timestampType").isin(0, 1), F.lit(False)), F.lit("bad_timestamp_type")))


def split_clean(log: DataFrame):
    """Split a log into clean messages (one row per position) and quarantined rows.

    Identical copies of a row collapse on the map side of one aggregation over
    all columns; a position left with more than one distinct row is a conflict,
    and all its rows are quarantined.
    """
    shapes = (log.withColumn("reason", invalid_reason(log))
              .groupBy(*LOG_COLUMNS, "reason").agg(F.count("*").alias("copies")))
    valid = shapes.where(F.col("reason").isNull())
    per_pos = valid.groupBy(*POSITION).agg(F.count("*").alias("_shapes"))
    marked = valid.join(per_pos, POSITION)
    clean = marked.where(F.col("_shapes") == 1).select(*LOG_COLUMNS)
    conflicts = (marked.where(F.col("_shapes") > 1)
                 .select(*LOG_COLUMNS, F.lit("conflicting_copies").alias("reason"), "copies"))
    rejected = shapes.where(F.col("reason").isNotNull()).select(*LOG_COLUMNS, "reason", "copies")
    return clean, rejected.unionByName(conflicts)


def write_archive(clean: DataFrame, path: str) -> None:
    """Write the clean log partitioned by topic and range of offsets; a rerun replaces the whole table."""
    ranged = clean.withColumn(OFFSET_RANGE, F.floor(F.col("offset") / OFFSETS_PER_RANGE))
    ranged.write.mode("overwrite").partitionBy("topic", OFFSET_RANGE).parquet(path)


def read_archive(spark, path: str) -> DataFrame:
    """The clean log with its range column, so that a replay reads only the folders from its start on."""
    return spark.read.schema(T.StructType([*LOG_SCHEMA.fields, T.StructField(OFFSET_RANGE, T.LongType())])).parquet(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    rejected.write.mode("overwrite").parquet(path)


def merge_new_positions(delivered: DataFrame, sink: DataFrame, path: str, staging: str) -> int:
    """Insert delivered messages whose position the sink does not hold yet.

    Stored positions are left unchanged, so merging the same delivery again
    adds nothing. The new rows are first written to ``staging`` so the append
    reads a fixed input, not the table it grows. Returns the rows inserted.
    """
    new = delivered.distinct().join(sink.select(*POSITION), POSITION, "left_anti")
    new.select(*sink.columns).write.mode("overwrite").parquet(staging)
    staged = delivered.sparkSession.read.parquet(staging).select(*sink.columns)
    n = staged.count()
    if n:
        staged.write.mode("append").partitionBy("topic").parquet(path)
    return n
