"""The landed status feed: parsing, quarantine, projection and de-duplication.

A landed line becomes a status row only when it is a JSON object. Fields are
typed by their JSON kind (see :mod:`tidemark.functions.statuses`), so a string
id is a null id, never a converted number.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tidemark.functions import statuses as S
from tidemark.schemas import STATUS_FIELDS

PARSED_FIELDS = ["createdAt", "id", "text", "source", "retweetCount", "user", "hashtags"]


def with_variant(lines: DataFrame) -> DataFrame:
    S.accept_repeated_names(lines.sparkSession)
    return lines.withColumn("_v", S.parsed(F.col("value")))


def keep_where(df: DataFrame, cols: dict, keep) -> DataFrame:
    """Add computed ``cols`` and keep rows where ``keep(row)`` holds, computing
    each column once per row.

    A plain filter on a computed column is pushed below the projection that
    computes it, so the (costly) JSON parse would run twice; selecting through
    a one-element array keeps the parse and the test in one expression.
    """
    packed = F.struct(*[c.alias(n) for n, c in cols.items()])
    return df.select("*", F.inline(F.filter(F.array(packed), keep)))


def object_lines(lines: DataFrame) -> DataFrame:
    """Lines whose value is a JSON object, with the parsed value as ``_v``."""
    S.accept_repeated_names(lines.sparkSession)
    return keep_where(lines, {"_v": S.parsed(F.col("value"))}, lambda r: S.is_object(r["_v"]))


def parse_statuses(lines: DataFrame, keep=("line_id",)) -> DataFrame:
    """Typed status rows for lines that are JSON objects, with a ``corrupt`` flag
    for objects holding a declared field of the wrong JSON kind."""
    v = object_lines(lines)
    cols = S.status_columns(F.col("_v"))
    return v.select(*keep, *[cols[c].alias(c) for c in PARSED_FIELDS],
                    S.type_mismatch(F.col("_v")).alias("corrupt"))


def status_rows(lines: DataFrame, keep=("line_id",), fields=STATUS_FIELDS) -> DataFrame:
    """The stored status fields (table order) of every line that is a JSON object."""
    v = object_lines(lines)
    cols = S.status_columns(F.col("_v"))
    return v.select(*keep, *[cols[c].alias(c) for c in fields])


def quarantine_reason(value, v):
    """Why a line cannot become a well-typed status row, or null when it can."""
    return (F.when(S.is_blank(value), F.lit("blank"))
            .when(v.isNull(), F.lit("malformed"))
            .when(~S.is_object(v), F.lit("not_object"))
            .when(S.type_mismatch(v), F.lit("type_mismatch")))


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines set aside with a reason: blank, malformed, not_object or type_mismatch."""
    v = with_variant(lines)
    r = quarantine_reason(F.col("value"), F.col("_v"))
    return keep_where(v, {"reason": r}, lambda x: x["reason"].isNotNull()).select(
        "line_id", "file_name", "reason", "value")


def batch_counts(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, status rows, junk and lines with mistyped fields."""
    v = with_variant(lines)
    obj = S.is_object(F.col("_v"))
    mism = obj & S.type_mismatch(F.col("_v"), with_strings=False)
    return (v.groupBy("file_name")
            .agg(F.max("landed_at").alias("landed_at"), F.count("*").alias("lines"),
                 F.count_if(obj).alias("statuses"), F.count_if(mism).alias("mismatched"))
            .select("file_name", "landed_at", "lines", "statuses",
                    (F.col("lines") - F.col("statuses")).alias("junk"), "mismatched"))


def encode_json(parsed: DataFrame, fields=PARSED_FIELDS) -> DataFrame:
    """One JSON object per parsed row holding exactly its non-null fields."""
    return parsed.select("line_id", S.status_json([F.col(c) for c in fields]).alias("json"))


def keyword_filter(lines: DataFrame, keywords) -> DataFrame:
    """Statuses whose text holds any keyword as a whole word, ignoring case."""
    kws = sorted({S.fold_word(k) for k in keywords if k})
    if not kws:
        raise ValueError("give at least one keyword")
    v = object_lines(lines)
    text = S.typed_member(F.col("_v"), "$.text", "string", "string")
    hit = F.arrays_overlap(S.words(text), F.array(*[F.lit(k) for k in kws]))
    return v.select("line_id", text.alias("text")).where(F.col("text").isNotNull() & hit)


def created_at(lines: DataFrame) -> DataFrame:
    """Each status's ``createdAt`` as a UTC timestamp and the form it was written in."""
    v = object_lines(lines)
    c = S.typed_member(F.col("_v"), "$.createdAt", "string", "string")
    return (v.select("line_id", c.alias("createdAt")).where(F.col("createdAt").isNotNull())
            .select("line_id", "createdAt", S.created_at_utc(F.col("createdAt")).alias("created_at"),
                    S.created_at_form(F.col("createdAt")).alias("form")))


def latest_by_id(lines: DataFrame) -> DataFrame:
    """One row per status id from its latest landed line (ties: larger line_id).

    A max over (landed_at, line_id, row) per id: partial aggregation, no sort.
    A status re-fetched many times, or one account's statuses, stay cheap.
    """
    rows = status_rows(lines, keep=("line_id", "landed_at")).where(F.col("id").isNotNull())
    payload = F.struct("landed_at", "line_id", "createdAt", "user", "text", "retweetCount")
    return (rows.groupBy("id").agg(F.max(payload).alias("p"), F.count("*").alias("fetches"))
            .select("id", "p.createdAt", "p.user", "p.text", "p.retweetCount", "p.line_id", "fetches"))


# What lies outside of names in backticks is followed by an even number of them.
_OUTSIDE_NAMES = "(?=([^`]*`[^`]*`)*[^`]*$)"


def inferred_schema() -> Column:
    """Aggregate: the merged schema of all parsed lines ``_v``, as text that ``from_json`` takes.

    Members are merged by path. A member keeps its type if all values agree,
    whole numbers beside fractions are numbers, and any other mix is text.
    """
    schema = F.regexp_replace(F.schema_of_variant_agg("_v"), r"\bOBJECT<" + _OUTSIDE_NAMES, "STRUCT<")
    return F.regexp_replace(schema, r"\bVARIANT\b(?!:)" + _OUTSIDE_NAMES, "STRING")


def schema_per_batch(lines: DataFrame) -> DataFrame:
    """One merged nested schema per landed file, inferred from all its objects."""
    return object_lines(lines).groupBy("file_name").agg(F.count("*").alias("objects"), inferred_schema().alias("schema"))


def _storable(kind: T.DataType) -> T.DataType | None:
    """A type without members that no value was ever seen of, which a table cannot store; None if nothing is left."""
    if isinstance(kind, T.StructType):
        fields = [(f.name, _storable(f.dataType)) for f in kind.fields]
        return T.StructType([T.StructField(name, t) for name, t in fields if t]) if any(t for _, t in fields) else None
    if isinstance(kind, T.ArrayType):
        element = _storable(kind.elementType)
        return T.ArrayType(element) if element else None
    return None if isinstance(kind, T.NullType) else kind


def schema_of_lines(lines: DataFrame) -> T.StructType:
    """One schema for every field that any line carries, at any depth; only the schema reaches the driver."""
    text = object_lines(lines).agg(inferred_schema().alias("schema")).first().schema
    return (_storable(T.DataType.fromDDL(text)) if text.startswith("STRUCT<") else None) or T.StructType()


def all_fields(lines: DataFrame, schema: T.StructType, keep=("line_id",)) -> DataFrame:
    """Every object line as a typed ``record`` of ``schema``; the schema may come from other lines."""
    return object_lines(lines).select(*keep, F.from_json("value", schema).alias("record"))


def trending_hashtags(lines: DataFrame, top: int = 10) -> DataFrame:
    """Per UTC hour the ``top`` hashtags by the number of statuses using them, ties by hashtag.

    A status counts once, however often it was fetched or landed.
    """
    rows = object_lines(lines).select(
        S.typed_member(F.col("_v"), "$.id", "integer", "bigint").alias("id"), S.hashtags(F.col("_v")).alias("hashtags"),
        F.date_trunc("hour", S.created_at_utc(S.typed_member(F.col("_v"), "$.createdAt", "string", "string"))).alias("hour"))
    used = (rows.where("id IS NOT NULL AND hour IS NOT NULL").select("id", "hour", F.explode("hashtags").alias("hashtag"))
            .select("id", "hour", F.lower("hashtag").alias("hashtag")).where("hashtag <> ''").distinct())
    counts = used.groupBy("hour", "hashtag").agg(F.count("*").alias("statuses"))
    order = Window.partitionBy("hour").orderBy(F.desc("statuses"), "hashtag")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("hour", "rank", "hashtag", "statuses"))


def archive_versions(archive: DataFrame) -> DataFrame:
    """Rows of both table versions as one table matched by column name.

    Rows of the first version (run ``feed-v1``) carry only four status fields;
    the by-name union reads them back with a null id.
    """
    v1 = archive.where(F.col("run_name") == "feed-v1").select("createdAt", "user", "text", "retweetCount", "run_name")
    v2 = archive.where(~F.col("run_name").eqNullSafe("feed-v1")).select(*STATUS_FIELDS, "run_name")
    return v2.unionByName(v1, allowMissingColumns=True).select(*STATUS_FIELDS, "run_name")


def distinct_rows_with_copies(table: DataFrame) -> DataFrame:
    """Distinct rows with the number of copies of each (nulls compare equal)."""
    return table.groupBy(*table.columns).agg(F.count("*").alias("copies"))


def batch_views(lines: DataFrame, view: str = "landed_statuses") -> DataFrame:
    """The load's statement over the rows of every landed file.

    The rows become the view ``view``, replacing an earlier one, and one
    statement reads them all with the names of their files. The streaming load
    does the same for each micro-batch.
    """
    status_rows(lines, keep=("file_name",)).createOrReplaceTempView(view)
    return lines.sparkSession.sql(f"SELECT file_name, {', '.join(STATUS_FIELDS)} FROM {view}")


def filled_ids(archive: DataFrame, lines: DataFrame) -> DataFrame:
    """Every row of the status table, ids taken from the feed where a row has none.

    A row equals a feed status with the same creation text, text and author.
    ``candidates`` counts the ids of such statuses; only a single one is taken.
    """
    key = ["createdAt", "text", "author"]
    known = status_rows(lines, keep=()).select("createdAt", "text", F.col("user.id").alias("author"), "id").dropna().distinct()
    known = known.groupBy(*key).agg(F.count("*").alias("_n"), F.min("id").alias("_id"))
    rows = archive.withColumn("author", F.col("user.id"))
    # Only rows that can equal a status are shuffled by what they hold.
    complete = F.expr("id IS NULL AND createdAt IS NOT NULL AND text IS NOT NULL AND author IS NOT NULL")
    found = rows.where(complete).join(known, key, "left").withColumns(
        {"id": F.when(F.col("_n") == 1, F.col("_id")), "candidates": F.coalesce("_n", F.lit(0).cast("bigint"))})
    others = rows.where(~complete).withColumn("candidates", F.when(F.col("id").isNull(), F.lit(0).cast("bigint")))
    return found.select(*archive.columns, "candidates").unionByName(others.select(*archive.columns, "candidates"))
