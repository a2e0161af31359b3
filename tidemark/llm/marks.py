"""Filters of bounded size that go to every task ahead of a join, so that few rows have to move for it."""

from pyspark.sql import DataFrame, functions as F

# Bits of a filter.
MARKS = 1 << 25


def _marked(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` with ``hit``: whether a value with the same hash as that of ``column`` is among ``wanted``."""
    at = lambda name: F.pmod(F.xxhash64(name), F.lit(MARKS)).alias("at")
    marks = wanted.select(at(wanted.columns[0])).groupBy(F.expr("at div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(at % 64)))").alias("bits"))
    return rows.select("*", at(column)).join(F.broadcast(marks), F.expr("at div 64 = word"), "left").withColumn(
        "hit", F.expr("coalesce(getbit(bits, int(at % 64)) = 1, false)"))


def likely(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``column`` is among the values ``wanted``, and few others: the more values, the more pass in vain."""
    return _marked(rows, column, wanted).where("hit").select(*rows.columns)


def unlikely(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows that ``likely`` leaves out. None of them has a value that is wanted."""
    return _marked(rows, column, wanted).where("NOT hit").select(*rows.columns)
