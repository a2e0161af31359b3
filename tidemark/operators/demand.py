"""Forecasts a station's hourly departures from its own past weeks."""

from pyspark.sql import DataFrame, functions as F

from tidemark.operators.log import of_topics
from tidemark.streaming.topic_tables import typed_messages

HOUR_S, WEEK_HOURS, WEEKS = 3600, 168, 3


def hourly_departures(log: DataFrame, start_s: int) -> DataFrame:
    """Departures per station and hour from three weeks before ``start_s`` to one week after it.

    ``hour`` counts full hours from ``start_s``, a full hour itself.
    """
    if start_s % HOUR_S:
        raise ValueError(f"not the start of an hour: {start_s}")
    sent = typed_messages(of_topics(log, ["trips"])).select(
        "topic", "partition", "offset", F.col("trip.start_station").alias("station"), F.col("trip.start_time").alias("at"))
    near = F.col("at").between(start_s - WEEKS * WEEK_HOURS * HOUR_S, start_s + WEEK_HOURS * HOUR_S - 1)
    hour = F.floor((F.col("at") - start_s) / HOUR_S)
    return (sent.where(near & F.col("station").isNotNull()).dropDuplicates(["topic", "partition", "offset"])
            .groupBy("station", hour.alias("hour")).agg(F.count("*").alias("departures")))


def forecast(counts: DataFrame, start_s: int) -> DataFrame:
    """station, hour, departures and forecast for every hour of the week from ``start_s``.

    The forecast lies between the station's mean hour and the mean of the same
    hour of its past weeks. How far it follows the latter is measured for each
    station: each past week is forecast from the other two, and the share with
    the least squared error is taken. A station with equal weeks repeats them;
    one without a rhythm keeps its mean.
    """
    # One row for each station and hour of the week: three past counts and the one to come.
    slot = F.pmod("hour", F.lit(WEEK_HOURS))
    week = F.floor(F.col("hour") / WEEK_HOURS)
    of_week = lambda w: F.sum(F.when(week == w, F.col("departures")).otherwise(0))
    seen = counts.groupBy("station", slot.alias("slot")).agg(
        *[of_week(-w).alias(f"w{w}") for w in (1, 2, 3)], of_week(0).alias("departures"))
    past = F.col("w1") + F.col("w2") + F.col("w3")
    # Hours without departures have no row, so sums over all hours are put together from those that have one.
    products = F.expr("w1 * w2 + w1 * w3 + w2 * w3")
    sums = seen.groupBy("station").agg(F.sum(past).alias("n"), F.sum(products).alias("p"),
                                       F.sum(F.expr("w1 * w1 + w2 * w2 + w3 * w3")).alias("q")).where("n > 0")
    hours = WEEKS * WEEK_HOURS
    mean = F.col("n") / hours
    # Over all past hours y, with s the mean of the same hour in the other weeks: sum of (y - mean)(s - mean), of (s - mean)^2.
    together = F.col("p") - hours * mean * mean
    alone = (F.col("q") + F.col("p")) / 2 - hours * mean * mean
    share = F.when(alone > 1e-9, F.least(F.greatest(together / alone, F.lit(0.0)), F.lit(1.0))).otherwise(0.0)
    every = sums.select("station", mean.alias("mean"), share.alias("share"),
                        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(WEEK_HOURS - 1).cast("bigint"))).alias("slot"))
    usual = F.coalesce(past, F.lit(0)) / WEEKS
    return every.join(seen, ["station", "slot"], "left").select(
        "station", F.timestamp_seconds(start_s + F.col("slot") * HOUR_S).alias("hour"),
        F.coalesce("departures", F.lit(0).cast("bigint")).alias("departures"),
        (F.col("mean") + F.col("share") * (usual - F.col("mean"))).alias("forecast"))
