"""Jobs about stations: bikes leaving and reaching them, outages, lost bikes, complaints and demand."""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.functions.decode import utf8_text
from tidemark.functions.statuses import accept_repeated_names, parsed, typed_member
from tidemark.operators import demand, stations
from tidemark.operators.log import of_topics
from tidemark.plans.params import FORECAST_START_MS
from tidemark.schemas import POSITION
from tidemark.sinks.storage import job_folder
from tidemark.sources import tables

HOUR_S = 3600
# The seconds that a timestamp can name: years 1 to 9999.
FIRST_S, LAST_S = -62_135_596_800, 253_402_300_799
COUNTS = ["departures", "arrivals", "moved_out", "moved_in"]


def _move(station: Column, second: Column, **counts) -> Column:
    """What a message changes at one station in one hour."""
    return F.struct(station.alias("station"), F.timestamp_seconds(F.floor(second / HOUR_S) * HOUR_S).alias("hour"),
                    *[counts.get(name, F.lit(0)).cast("bigint").alias(name) for name in COUNTS])


def station_moves(log: DataFrame) -> DataFrame:
    """Every trip and truck message once, by position, with its ``moves`` at two stations.

    ``moves`` is null where the value is no JSON object, lacks a member of
    the right type or names a time that does not exist. Repeated rows are removed after parsing, so that only
    moves are shuffled, not payloads.
    """
    accept_repeated_names(log.sparkSession)
    one, v = F.lit(1), F.col("_v")
    text = lambda name: typed_member(v, f"$.{name}", "string", "string")
    number = lambda name: typed_member(v, f"$.{name}", "integer", "bigint")
    values = of_topics(log, ["trips", "rebalancing"]).select(
        *POSITION, F.unix_seconds("timestamp").alias("_at"), parsed(utf8_text(F.col("value"))).alias("_v"))
    fields = values.select(
        *POSITION, "_at", number("start_time").alias("start"), number("duration_s").alias("duration"),
        number("bikes").alias("bikes"),
        F.when(F.col("topic") == "trips", text("start_station")).otherwise(text("from_station")).alias("a"),
        F.when(F.col("topic") == "trips", text("end_station")).otherwise(text("to_station")).alias("b"))
    a, b, start, end = F.col("a"), F.col("b"), F.col("start"), F.try_add("start", "duration")
    stations = a.isNotNull() & b.isNotNull()
    in_time = start.between(FIRST_S, LAST_S) & end.between(FIRST_S, LAST_S)
    trip = F.array(_move(a, start, departures=one), _move(b, end, arrivals=one))
    truck = F.array(_move(a, F.col("_at"), moved_out=F.col("bikes")), _move(b, F.col("_at"), moved_in=F.col("bikes")))
    moves = (F.when(stations & (F.col("topic") == "trips") & in_time, trip)
             .when(stations & (F.col("topic") == "rebalancing") & F.col("bikes").isNotNull(), truck))
    return fields.select(*POSITION, moves.alias("moves")).distinct()


def station_flow_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes leaving and reaching every station per hour, by trips and by trucks.

    Shows where bikes run out or pile up. Messages that cannot be read are
    written to a table of their own with their positions.
    """
    path = job_folder(spark, "station-moves")
    moves = station_moves(tables.topic_log(spark, folder))
    moves.withColumn("readable", F.col("moves").isNotNull()).write.partitionBy("readable").parquet(path)
    stored = spark.read.schema(moves.schema.add("readable", "boolean")).parquet(path)
    sums = (stored.where("readable").select(F.inline("moves")).groupBy("station", "hour")
            .agg(*[F.sum(name).alias(name) for name in COUNTS]))
    return sums.withColumn("net", F.expr("arrivals + moved_in - departures - moved_out"))


def station_outage_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which a station reported no bike to rent or no free dock."""
    return stations.outage_periods(stations.station_reports(tables.topic_log(spark, folder), "bikes_available", "docks_available"))


def station_stock_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Every change in a station's reported bikes, and the part that neither trips nor trucks explain."""
    log = tables.topic_log(spark, folder)
    return stations.stock_changes(stations.station_reports(log, "bikes_available"), stations.bike_moves(log))


def status_station_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every post that names a station beside what that station had last reported."""
    reports = stations.station_reports(tables.topic_log(spark, folder), "bikes_available", "docks_available")
    return stations.last_reports(stations.station_mentions(tables.feed_lines(spark, folder)), reports)


def station_demand_forecast(spark: SparkSession, folder: str, start_ms: int = FORECAST_START_MS) -> DataFrame:
    """Departures of every station and hour of the week from ``start_ms``, forecast from the three weeks before."""
    start_s = start_ms // 1000
    return demand.forecast(demand.hourly_departures(tables.topic_log(spark, folder), start_s), start_s)
