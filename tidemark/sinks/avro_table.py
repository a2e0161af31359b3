"""The status table stored as Avro, written through the catalog.

Spark reads and writes Avro through the spark-avro module (``USING avro``) or,
in a session with Hive support, through the Hive Avro SerDe
(``STORED AS AVRO``). The table is created if absent and written by name.
"""

from pyspark.sql import DataFrame, SparkSession

from tidemark.sinks.status_table import STATUS_COLUMNS, align

STATUS_DDL = ("createdAt STRING, user STRUCT<id: BIGINT, screenName: STRING, lang: STRING>, text STRING, "
              "retweetCount BIGINT, id BIGINT, run_name STRING, batch_id BIGINT")


def avro_available(spark: SparkSession) -> str:
    """'module' when spark-avro is on the classpath, 'hive' with Hive support, else ''."""
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroFileFormat")
        return "module"
    except Exception:
        pass
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive":
        return "hive"
    return ""


def write_status_avro(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Create ``table`` stored as Avro if absent, insert ``rows`` by name, read it back."""
    how = avro_available(spark)
    if not how:
        raise RuntimeError("Avro tables need the spark-avro module or a session with Hive support")
    using = "USING avro" if how == "module" else "STORED AS AVRO"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({STATUS_DDL}) {using}")
    # Columns are aligned by name first, so the positional insert cannot swap fields.
    align(rows).write.insertInto(table)
    return spark.table(table).select(*STATUS_COLUMNS)
