"""Counts along the timeline of a key, however many rows the key has.

A timeline is cut into days. Only the rows of one day of one key are put in
order by one task; the counts of all earlier days come from one row per day.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.sinks.storage import job_folder

DAY_S = 86_400


def count_before(rows: DataFrame, keys: list[str], order: list[str], counted: Column) -> DataFrame:
    """``rows`` with ``before``: how many earlier rows of the same keys are ``counted``.

    ``order`` begins with a time in epoch seconds and must be unique within the
    keys. Keys and times may not be null. The rows are read twice, so they are
    written first.
    """
    path = job_folder(rows.sparkSession, "timelines")
    rows.withColumns({"_day": F.floor(F.col(order[0]) / DAY_S), "_counted": counted.cast("int")}).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    days = rows.groupBy(*keys, "_day").agg(F.sum("_counted").alias("_n"))
    earlier = lambda *within: Window.partitionBy(*within).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, "_day", F.sum("_n").over(earlier(*keys).orderBy("_day")).alias("_days"))
    today = F.sum("_counted").over(earlier(*keys, "_day").orderBy(*order))
    before = F.coalesce("_days", F.lit(0)) + F.coalesce("_today", F.lit(0))
    return (rows.withColumn("_today", today).join(days, [*keys, "_day"])
            .withColumn("before", before).drop("_day", "_counted", "_days", "_today"))
