"""Tables that are replaced as a whole, in one step.

A new version is written into a folder of its own beside the older ones. One
more row in the table ``versions`` then makes it the current one. Until that row is
there, readers see the version before, so a failure midway leaves the table as
it was. Older versions stay readable. One job at a time may publish.
"""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, types as T

from tidemark.sinks.storage import read_written

VERSIONS = "number bigint, folder string, schema string"


def _newest(spark: SparkSession, path: str):
    return read_written(spark, f"{path}/versions", VERSIONS).orderBy("number", ascending=False).first()


def publish(rows: DataFrame, path: str, *partitions: str) -> int:
    """Write ``rows``, which may come from the table itself, as its next version; returns the version's number."""
    spark = rows.sparkSession
    newest = _newest(spark, path)
    number = newest.number + 1 if newest else 1
    folder = f"version-{number}-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(*partitions).parquet(f"{path}/{folder}")
    # One row is one file, which appears under its name only when it is complete.
    spark.createDataFrame([(number, folder, rows.schema.json())], VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return number


def read(spark: SparkSession, path: str) -> DataFrame:
    """The current version, with the columns it was published with; raises ``LookupError`` before the first one."""
    newest = _newest(spark, path)
    if newest is None:
        raise LookupError(f"no version of {path} has been published")
    schema = T.StructType.fromJson(json.loads(newest.schema))
    return spark.read.schema(schema).parquet(f"{path}/{newest.folder}").select(*schema.fieldNames())
