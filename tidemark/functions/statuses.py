"""Status JSON: exact type checks, typed fields, encoding and dates.

Landed lines are parsed once into a VARIANT (``try_parse_json``), and every
declared field is taken only when its JSON type fits: integers for ids and
counts, strings for text fields, an object for ``user``. A field of the wrong
JSON type becomes null on its own (other fields are kept) and marks the line as
mismatched; strings are never converted to numbers. All of this stays inside
JVM expressions, so parsing runs in whole-stage code generation.
"""

from pyspark.sql import Column, SparkSession, functions as F

# JSON integer kinds a VARIANT reports for numbers that fit in 64 bits.
INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# Declared status fields: (name, JSON kind, Spark type).
STATUS_SCALARS = [
    ("createdAt", "string", "string"),
    ("id", "integer", "bigint"),
    ("text", "string", "string"),
    ("source", "string", "string"),
    ("retweetCount", "integer", "bigint"),
]
USER_MEMBERS = [
    ("id", "integer", "bigint"),
    ("screenName", "string", "string"),
    ("lang", "string", "string"),
]

# The feed's date form ('Mar 4, 2026 3:05:09 PM') and the ISO form, both UTC.
US_DATE_PATTERN = "MMM d, yyyy h:mm:ss a"
ISO_DATE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"
US_DATE_FORM = (r"\A(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4} "
                r"[0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)\z")
ISO_DATE_FORM = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def accept_repeated_names(spark: SparkSession) -> None:
    """Let the session's JSON parser take objects that repeat a member name; the last one counts.

    Without this setting such an object counts as malformed.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def parsed(value: Column) -> Column:
    """The line as a VARIANT, null when it is not one valid JSON value.

    The parser stops after the first value. Text behind it breaks either a list
    or an object made around the line, so both must be valid.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}")))
    return F.when(listed.isNotNull(), F.variant_get(member, "$.v", "variant"))


def kind_of(v: Column, path: str) -> Column:
    """JSON kind of the member at ``path``: null when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_blank(value: Column) -> Column:
    return value.isNull() | value.rlike(r"^\s*$")


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _fits(kind: Column, json_kind: str) -> Column:
    if json_kind == "integer":
        return kind.isin(INTEGER_KINDS)
    if json_kind == "string":
        return kind == "STRING"
    if json_kind == "boolean":
        return kind == "BOOLEAN"
    if json_kind == "object":
        return kind.startswith("OBJECT")
    raise ValueError(json_kind)


def _misfits(kind: Column, json_kind: str) -> Column:
    return F.coalesce(kind.isNotNull() & (kind != "VOID") & ~_fits(kind, json_kind), F.lit(False))


def typed_member(v: Column, path: str, json_kind: str, spark_type: str) -> Column:
    """The member at ``path`` as ``spark_type`` when its JSON kind fits, else null."""
    return F.when(_fits(kind_of(v, path), json_kind), F.variant_get(v, path, spark_type))


def member_misfits(v: Column, path: str, json_kind: str) -> Column:
    return _misfits(kind_of(v, path), json_kind)


def user_struct(v: Column) -> Column:
    """``user`` as struct(id, screenName, lang), members matched by name."""
    u = F.struct(*[typed_member(v, f"$.user.{m}", k, t).alias(m) for m, k, t in USER_MEMBERS])
    return F.when(_fits(kind_of(v, "$.user"), "object"), u)


def hashtags(v: Column) -> Column:
    """Texts of ``hashtagEntities``; non-string texts become null elements."""
    items = F.try_variant_get(v, "$.hashtagEntities", "array<variant>")
    return F.transform(items, lambda e: F.when(kind_of(e, "$.text") == "STRING",
                                               F.variant_get(e, "$.text", "string")))


def type_mismatch(v: Column, with_strings: bool = True) -> Column:
    """True when a declared field is present with the wrong JSON kind.

    ``with_strings=False`` checks only ``id``, ``retweetCount`` and ``user``
    itself, the fields whose kind decides whether a row can be stored.
    """
    checks = [member_misfits(v, "$.id", "integer"), member_misfits(v, "$.retweetCount", "integer"),
              member_misfits(v, "$.user", "object")]
    if with_strings:
        user_ok = _fits(kind_of(v, "$.user"), "object")
        checks.append(F.coalesce(user_ok & member_misfits(v, "$.user.id", "integer"), F.lit(False)))
        for name in ("createdAt", "text", "source"):
            checks.append(member_misfits(v, f"$.{name}", "string"))
        for name in ("screenName", "lang"):
            checks.append(F.coalesce(user_ok & member_misfits(v, f"$.user.{name}", "string"), F.lit(False)))
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def status_columns(v: Column) -> dict:
    """All declared status fields of a parsed line, by name."""
    cols = {name: typed_member(v, f"$.{name}", k, t) for name, k, t in STATUS_SCALARS}
    cols["user"] = user_struct(v)
    cols["hashtags"] = hashtags(v)
    return cols


def status_json(cols: list) -> Column:
    """One JSON object per row with exactly the non-null fields (nulls left out,
    also inside nested structs); 64-bit numbers are written exactly."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "true"})


def _read_as(text: Column, form: str, pattern: str) -> Column:
    """A UTC timestamp from text that has exactly the ``form``; the date parser alone would also take other cases."""
    return F.when(text.rlike(form), F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z")))


def created_at_utc(text: Column) -> Column:
    """``createdAt`` text to a UTC timestamp in the US or ISO form, else null."""
    return F.coalesce(_read_as(text, US_DATE_FORM, US_DATE_PATTERN), _read_as(text, ISO_DATE_FORM, ISO_DATE_PATTERN))


def created_at_form(text: Column) -> Column:
    return (F.when(_read_as(text, US_DATE_FORM, US_DATE_PATTERN).isNotNull(), F.lit("us"))
            .when(_read_as(text, ISO_DATE_FORM, ISO_DATE_PATTERN).isNotNull(), F.lit("iso")))


def fold_case(text: Column) -> Column:
    """Case-fold text: upper- then lower-casing applies the full Unicode
    mappings, so 'Straße' and 'STRASSE' fold alike, as do ligatures.

    The optimizer rewrites lower(upper(x)) to lower(x); passing the upper-cased
    text through an explicit collation keeps both steps.
    """
    upper = F.collate(F.upper(text), "UNICODE")
    return F.collate(F.lower(upper), "UTF8_BINARY")


def fold_word(word: str) -> str:
    """The same folding for a word given in Python."""
    return word.upper().lower()


def words(text: Column) -> Column:
    """Case-folded words: text split at every character that is not a letter or digit."""
    return F.filter(F.split(fold_case(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
