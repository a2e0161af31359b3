"""Intermediate tables that several later steps read, kept in the shared folder.

A written table survives lost executors and is computed once; its known size
also lets Spark choose the join that fits it.
"""

from pyspark.sql import DataFrame

from tidemark.sinks.storage import job_folder


def staged(frame: DataFrame, name: str) -> DataFrame:
    """The rows of ``frame``, written to a new folder of the session's shared base and read back."""
    spark = frame.sparkSession
    path = job_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
