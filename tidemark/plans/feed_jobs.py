"""Jobs over the landed status feed and the status table's stored rows."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import feed as D
from tidemark.operators.members import schema_drift
from tidemark.plans.params import KEYWORDS
from tidemark.sources import tables


def feed_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed status rows of every line that is a JSON object, flagged when mistyped."""
    return D.parse_statuses(tables.feed_lines(spark, folder))


def _is_integer(path: str, src: str) -> str:
    return (f"(json_type({src}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST(json_extract({src}, '{path}') AS BIGINT) IS NOT NULL)")


def _typed(path: str, kind: str, src: str = "jv") -> str:
    """A declared member in SQL: its value when the JSON kind fits, else null."""
    if kind == "integer":
        return f"CASE WHEN {_is_integer(path, src)} THEN CAST(json_extract({src}, '{path}') AS BIGINT) END"
    return f"CASE WHEN json_type({src}, '{path}') = 'VARCHAR' THEN json_extract_string({src}, '{path}') END"


def _misfit(path: str, kind: str, src: str = "jv") -> str:
    kind_sql = f"json_type({src}, '{path}')"
    if kind == "integer":
        fits = _is_integer(path, src)
    else:
        fits = f"{kind_sql} = '{'OBJECT' if kind == 'object' else 'VARCHAR'}'"
    return f"COALESCE({kind_sql} <> 'NULL' AND NOT {fits}, false)"


USER_SQL = ("CASE WHEN json_type(jv, '$.user') = 'OBJECT' THEN struct_pack("
            f"id := {_typed('$.user.id', 'integer')}, screenName := {_typed('$.user.screenName', 'string')}, "
            f"lang := {_typed('$.user.lang', 'string')}) END")
HASHTAGS_SQL = ("CASE WHEN json_type(jv, '$.hashtagEntities') = 'ARRAY' THEN "
                "[CASE WHEN json_type(e, '$.text') = 'VARCHAR' THEN json_extract_string(e, '$.text') END "
                "FOR e IN json_extract(jv, '$.hashtagEntities[*]')] END")
NUMERIC_MISFIT_SQL = " OR ".join([_misfit("$.id", "integer"), _misfit("$.retweetCount", "integer"),
                                  _misfit("$.user", "object")])
ANY_MISFIT_SQL = " OR ".join([
    NUMERIC_MISFIT_SQL,
    f"(json_type(jv, '$.user') = 'OBJECT' AND ({_misfit('$.user.id', 'integer')} OR "
    f"{_misfit('$.user.screenName', 'string')} OR {_misfit('$.user.lang', 'string')}))",
    _misfit("$.createdAt", "string"), _misfit("$.text", "string"), _misfit("$.source", "string")])
IS_OBJECT_SQL = "COALESCE(json_type(jv) = 'OBJECT', false)"
# Feed lines with the value as JSON where it is valid JSON, else null.
LINES_SQL = "(SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM feed_lines)"

# Typed status fields of every object line, in SQL.
STATUS_ROWS_SQL = f"""(SELECT *, {_typed('$.createdAt', 'string')} AS "createdAt", {_typed('$.id', 'integer')} AS id,
  {_typed('$.text', 'string')} AS text, {_typed('$.source', 'string')} AS source,
  {_typed('$.retweetCount', 'integer')} AS "retweetCount", {USER_SQL} AS "user", {HASHTAGS_SQL} AS hashtags,
  {ANY_MISFIT_SQL} AS corrupt
FROM {LINES_SQL} l WHERE {IS_OBJECT_SQL})"""

PARSED_STATUSES_SQL = f"""
SELECT line_id, "createdAt", id, text, source, "retweetCount", "user", hashtags, corrupt FROM {STATUS_ROWS_SQL} s
"""


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cannot become a well-typed status row, with the reason."""
    return D.quarantine(tables.feed_lines(spark, folder))


QUARANTINED_LINES_SQL = f"""
SELECT line_id, file_name, reason, value FROM (
  SELECT line_id, file_name, value,
    CASE WHEN value IS NULL OR regexp_full_match(value, '\\s*') THEN 'blank'
         WHEN jv IS NULL THEN 'malformed'
         WHEN json_type(jv) <> 'OBJECT' THEN 'not_object'
         WHEN {ANY_MISFIT_SQL} THEN 'type_mismatch' END AS reason
  FROM {LINES_SQL} l) WHERE reason IS NOT NULL
"""


def json_schema_infer(spark: SparkSession, folder: str) -> DataFrame:
    """One merged nested schema per landed batch, widened where lines disagree."""
    return D.schema_per_batch(tables.feed_lines(spark, folder))


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed status rows written back as JSON objects without null fields."""
    return D.encode_json(D.parse_statuses(tables.feed_lines(spark, folder)))


def status_project(spark: SparkSession, folder: str) -> DataFrame:
    """The five stored status fields, in table order, of every object line."""
    return D.status_rows(tables.feed_lines(spark, folder))


STATUS_PROJECTION_SQL = f"""
SELECT line_id, "createdAt", "user", text, "retweetCount", id FROM {STATUS_ROWS_SQL} s
"""


def status_schema_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of both status table versions read as one table by column name."""
    return D.archive_versions(tables.status_archive(spark, folder))


BOTH_VERSIONS_SQL = """
SELECT "createdAt", "user", text, "retweetCount", CASE WHEN run_name = 'feed-v1' THEN NULL ELSE id END AS id, run_name
FROM status_archive
"""


def feed_keyword_filter(spark: SparkSession, folder: str, keywords=KEYWORDS) -> DataFrame:
    """Statuses whose text holds any keyword as a whole word, ignoring case."""
    return D.keyword_filter(tables.feed_lines(spark, folder), keywords)


KEYWORD_MATCHES_SQL = f"""
SELECT line_id, text FROM {STATUS_ROWS_SQL} s
WHERE text IS NOT NULL AND len(list_intersect(regexp_split_to_array(lower(text), '[^\\p{{L}}\\p{{N}}]+'),
                                              [{", ".join(repr(k) for k in KEYWORDS)}])) > 0
"""


def feed_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, status rows, junk lines and mistyped statuses."""
    return D.batch_counts(tables.feed_lines(spark, folder))


FEED_FILE_COUNTS_SQL = f"""
SELECT file_name, max(landed_at) AS landed_at, count(*) AS lines,
  count(*) FILTER (WHERE {IS_OBJECT_SQL}) AS statuses, count(*) - count(*) FILTER (WHERE {IS_OBJECT_SQL}) AS junk,
  count(*) FILTER (WHERE {IS_OBJECT_SQL} AND ({NUMERIC_MISFIT_SQL})) AS mismatched
FROM {LINES_SQL} l GROUP BY file_name
"""


def status_dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per status id from its latest landed fetch."""
    return D.latest_by_id(tables.feed_lines(spark, folder))


LATEST_FETCH_SQL = f"""
SELECT id, "createdAt", "user", text, "retweetCount", line_id, fetches FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS fetches FROM {STATUS_ROWS_SQL} s WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) = 1)
"""


def status_archive_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct status table rows with their number of copies."""
    return D.distinct_rows_with_copies(tables.status_archive(spark, folder))


DISTINCT_ARCHIVE_ROWS_SQL = """
SELECT "createdAt", "user", text, "retweetCount", id, run_name, batch_id, count(*) AS copies
FROM status_archive GROUP BY ALL
"""


def status_created_at_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each status's createdAt as a UTC timestamp, and the form it was written in."""
    return D.created_at(tables.feed_lines(spark, folder))


CREATED_AT_SQL = f"""
SELECT line_id, "createdAt", COALESCE(us, iso) AS created_at,
  CASE WHEN us IS NOT NULL THEN 'us' WHEN iso IS NOT NULL THEN 'iso' END AS form
FROM (SELECT line_id, "createdAt",
        timezone('UTC', try_strptime("createdAt", '%b %-d, %Y %-I:%M:%S %p')) AS us,
        timezone('UTC', try_strptime("createdAt", '%Y-%m-%dT%H:%M:%SZ')) AS iso
      FROM {STATUS_ROWS_SQL} s WHERE "createdAt" IS NOT NULL)
"""


def batch_sql_view(spark: SparkSession, folder: str) -> DataFrame:
    """The load's SELECT, run once through a view that holds the rows of all landed files."""
    return D.batch_views(tables.feed_lines(spark, folder))


BATCH_VIEW_ROWS_SQL = f"""
SELECT file_name, "createdAt", "user", text, "retweetCount", id FROM {STATUS_ROWS_SQL} s
"""


def feed_landing_delay(spark: SparkSession, folder: str, late_ms: int = 3_600_000) -> DataFrame:
    """Per landed file: how late its statuses landed after they were created,
    and how many landed more than ``late_ms`` late."""
    lines = tables.feed_lines(spark, folder)
    created = D.created_at(lines).join(lines.select("line_id", "file_name", "landed_at"), "line_id")
    delay = F.unix_millis("landed_at") - F.unix_millis("created_at")
    return (created.where(F.col("created_at").isNotNull()).withColumn("_d", delay)
            .groupBy("file_name")
            .agg(F.max("landed_at").alias("landed_at"), F.count("*").alias("statuses"),
                 F.max("_d").alias("max_delay_ms"), F.count_if(F.col("_d") > late_ms).alias("late_statuses")))


LANDING_DELAY_SQL = f"""
WITH c AS ({CREATED_AT_SQL}),
d AS (SELECT f.file_name, f.landed_at, epoch_ms(f.landed_at) - epoch_ms(c.created_at) AS dl
      FROM c JOIN feed_lines f USING (line_id) WHERE c.created_at IS NOT NULL)
SELECT file_name, max(landed_at) AS landed_at, count(*) AS statuses, max(dl) AS max_delay_ms,
  count(*) FILTER (WHERE dl > 3600000) AS late_statuses
FROM d GROUP BY file_name
"""


def trending_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most used hashtags of every hour of the status feed."""
    return D.trending_hashtags(tables.feed_lines(spark, folder))


TRENDING_HASHTAGS_SQL = f"""
WITH s AS (SELECT id, hashtags, timezone('UTC', COALESCE(try_strptime("createdAt", '%b %-d, %Y %-I:%M:%S %p'),
             try_strptime("createdAt", '%Y-%m-%dT%H:%M:%SZ'))) AS made FROM {STATUS_ROWS_SQL}),
u AS (SELECT DISTINCT id, date_trunc('hour', made) AS hour, lower(unnest(hashtags)) AS hashtag FROM s
      WHERE id IS NOT NULL AND made IS NOT NULL),
n AS (SELECT hour, hashtag, count(*) AS statuses FROM u WHERE hashtag <> '' GROUP BY ALL)
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY statuses DESC, hashtag) AS rank, hashtag, statuses FROM n
QUALIFY rank <= 10
"""


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Day by day, which members of the feed's objects appear, vanish or change type."""
    return schema_drift(tables.feed_lines(spark, folder))
