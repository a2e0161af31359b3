"""What stations reported, and how it fits trips, truck moves and posts about them."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, functions as F

from tidemark.functions import statuses as S
from tidemark.operators.feed import keep_where, object_lines
from tidemark.operators.log import of_topics
from tidemark.operators.timelines import count_before
from tidemark.streaming.topic_tables import typed_messages

# A station's name as people write it, in any case.
STATION_NAME = r"(?i)(?<![\p{L}\p{N}])(ST-[0-9]{4})(?![\p{L}\p{N}])"


def station_reports(log: DataFrame, *members: str) -> DataFrame:
    """station, at (epoch seconds) and ``members`` of every report that has them all.

    Of several reports for one station and second, the one with the largest
    partition and offset counts.
    """
    sent = keep_where(typed_messages(of_topics(log, ["station_status"])), {"_sent": F.col("report")}, lambda r: reduce(
        and_, [r["_sent"][m].isNotNull() for m in ("station_id", "reported_at", *members)])).select(
        F.col("_sent.station_id").alias("station"), F.col("_sent.reported_at").alias("at"),
        F.struct("partition", "offset", *[f"_sent.{m}" for m in members]).alias("report"))
    return sent.groupBy("station", "at").agg(F.max("report").alias("report")).select(
        "station", "at", *[f"report.{m}" for m in members])


def outage_periods(reports: DataFrame) -> DataFrame:
    """The longest runs of reports without a bike (``empty``) or without a free dock (``full``).

    All reports that follow the same number of reports without the problem
    belong together: those of one period, and the report that ends it.
    """
    problem = lambda name, left: F.struct(F.lit(name).alias("problem"), (F.col(left) == 0).alias("has"))
    rows = reports.select("station", "at", F.inline(F.array(problem("empty", "bikes_available"), problem("full", "docks_available"))))
    numbered = count_before(rows, ["station", "problem"], ["at"], ~F.col("has"))
    return (numbered.groupBy("station", "problem", "before")
            .agg(F.min("at").alias("started_at"), F.max(F.when(~F.col("has"), F.col("at"))).alias("ended_at"),
                 F.count_if("has").alias("reports"))
            .where("reports > 0").drop("before"))


def bike_moves(log: DataFrame) -> DataFrame:
    """station, at and ``bikes`` brought (or taken, if negative) by every trip and truck message, each message once.

    ``at`` is the first full second at which a report includes the move.
    """
    sent = typed_messages(of_topics(log, ["trips", "rebalancing"]))
    move = lambda station, at, bikes: F.struct(F.col(station).alias("station"), at.alias("at"), bikes.cast("decimal(20,0)").alias("bikes"))
    start, moved = F.col("trip.start_time"), F.col("move.bikes").cast("decimal(20,0)")
    at = F.ceil(F.unix_micros("timestamp") / F.lit(1_000_000))
    trip = F.array(move("trip.start_station", start, F.lit(-1)),
                   move("trip.end_station", F.try_add(start, F.col("trip.duration_s")), F.lit(1)))
    truck = F.array(move("move.from_station", at, -moved), move("move.to_station", at, moved))
    whole = lambda column, *members: F.expr(" AND ".join(f"{column}.{m} IS NOT NULL" for m in members))
    moves = (F.when(whole("trip", "start_station", "end_station", "start_time", "duration_s"), trip)
             .when(whole("move", "from_station", "to_station", "bikes"), truck))
    # Parsed first, so that repeated messages are found without shuffling payloads.
    once = keep_where(sent, {"moves": moves}, lambda r: r["moves"].isNotNull()).select("topic", "partition", "offset", "moves")
    return once.dropDuplicates(["topic", "partition", "offset"]).select(F.inline("moves")).where("at IS NOT NULL")


def stock_changes(reports: DataFrame, moves: DataFrame) -> DataFrame:
    """Per report but a station's first: the change since the report before, and the part that no move explains.

    A move counts towards the next report, which follows as many reports as the move does.
    Numbers that do not fit 64 bits are null.
    """
    reported = reports.select("station", "at", F.lit(0).cast("decimal(20,0)").alias("bikes"),
                              F.col("bikes_available").cast("decimal(20,0)").alias("stock"))
    seconds = (reported.unionByName(moves, allowMissingColumns=True).groupBy("station", "at")
               .agg(F.sum("bikes").alias("bikes"), F.max("stock").alias("stock")))
    numbered = count_before(seconds, ["station"], ["at"], F.col("stock").isNotNull())
    now = F.when(F.col("stock").isNotNull(), F.struct("at", "stock"))
    entry = lambda number, bikes, this, last: F.struct(
        number.alias("number"), bikes.alias("bikes"), this.alias("this"), last.alias("last"))
    nothing = F.lit(None)
    entries = F.array(entry(F.col("before"), F.col("bikes"), now, nothing), entry(F.col("before") + 1, nothing, nothing, now))
    pairs = (numbered.select("station", F.inline(entries)).groupBy("station", "number")
             .agg(F.sum("bikes").alias("flow"), F.max("this").alias("this"), F.max("last").alias("last"))
             .where("this IS NOT NULL AND last IS NOT NULL"))
    change, flow = F.col("this.stock") - F.col("last.stock"), F.col("flow")
    return pairs.select("station", F.col("this.at").alias("reported_at"), F.col("last.at").alias("previous_at"),
                        change.try_cast("bigint").alias("change"), flow.try_cast("bigint").alias("flow"),
                        (change - flow).try_cast("bigint").alias("unexplained"))


def station_mentions(lines: DataFrame) -> DataFrame:
    """id, station and at of every station that a status names; of several fetches of a status the latest counts."""
    v = F.col("_v")
    text = lambda name: S.typed_member(v, f"$.{name}", "string", "string")
    posts = object_lines(lines).select("landed_at", "line_id", S.typed_member(v, "$.id", "integer", "bigint").alias("id"),
                                       text("text").alias("text"), S.created_at_utc(text("createdAt")).alias("created"))
    named = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(STATION_NAME)), F.upper))
    posts = posts.where("id IS NOT NULL AND text IS NOT NULL AND created IS NOT NULL").select(
        "id", F.struct("landed_at", "line_id", F.unix_seconds("created").alias("at"), named.alias("stations")).alias("post"))
    return posts.groupBy("id").agg(F.max("post").alias("post")).select(
        "id", F.explode("post.stations").alias("station"), F.col("post.at").alias("at"))


def last_reports(mentions: DataFrame, reports: DataFrame) -> DataFrame:
    """Every mention with the latest report of that station up to its time, null if there is none.

    The report sought is the one with the number of reports that the mention follows.
    """
    posts = mentions.select("station", "at", "id")
    named = reports.join(mentions.select("station").distinct(), "station", "left_semi")
    # In one second, the report without an id stands before the mentions.
    rows = named.withColumn("id", F.lit(None).cast("bigint")).unionByName(posts, allowMissingColumns=True)
    rows = rows.withColumn("mention", F.col("id").isNotNull())
    numbered = count_before(rows, ["station"], ["at", "mention", "id"], ~F.col("mention"))
    known = numbered.where("NOT mention").select(
        "station", (F.col("before") + 1).alias("before"), "bikes_available", "docks_available", F.col("at").alias("reported_at"))
    return numbered.where("mention").select("id", "station", "before").join(known, ["station", "before"], "left").select(
        "id", "station", "bikes_available", "docks_available", "reported_at")
