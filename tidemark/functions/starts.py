"""Start arguments of an ingest job and typed topic lists.

A start is the exact word ``beginning`` or a recorded batch time written as
ASCII digits. Case and white space count: ``Beginning`` or `` 1772352000000``
are not accepted.
"""

from pyspark.sql import Column, functions as F

BEGINNING = "beginning"
DIGITS = r"^[0-9]+\z"


def start_kind(start: Column) -> Column:
    """'beginning', 'time', 'missing' (null or empty) or 'not_a_time'."""
    return (F.when(start.isNull() | (start == ""), F.lit("missing"))
            .when(start == BEGINNING, F.lit("beginning"))
            .when(start.rlike(DIGITS), F.lit("time"))
            .otherwise(F.lit("not_a_time")))


def start_time_ms(start: Column) -> Column:
    """The batch time of a digit start, null for anything else (or too large)."""
    return F.when(start.rlike(DIGITS), start.try_cast("bigint"))


def parse_start(start) -> tuple:
    """Validate a start argument given as Python text.

    Returns ``("beginning", None)`` or ``("time", ms)`` and raises ``ValueError``
    for anything else, before any data is read.
    """
    if start is None or start == "":
        raise ValueError("start is missing: give 'beginning' or a recorded batch time in epoch ms")
    if isinstance(start, int) and not isinstance(start, bool):
        if start < 0:
            raise ValueError(f"start {start!r} is not a batch time")
        return "time", start
    if start == BEGINNING:
        return "beginning", None
    if isinstance(start, str) and start.isascii() and start.isdigit():
        return "time", int(start)
    raise ValueError(f"start {start!r} is neither 'beginning' nor a batch time in epoch ms")


def topic_tokens(topics: Column) -> Column:
    """Split a typed comma-separated topic list; tokens kept exactly as typed,
    empty tokens dropped, repeats keep their first occurrence. Null gives []."""
    parts = F.split(F.coalesce(topics, F.lit("")), ",", -1)
    return F.array_distinct(F.filter(parts, lambda t: t != ""))


def clean_topics(topics) -> list:
    """Python form of :func:`topic_tokens` for a topic list given by a caller."""
    if topics is None:
        return []
    if isinstance(topics, str):
        topics = topics.split(",")
    out = []
    for t in topics:
        if t != "" and t not in out:
            out.append(t)
    return out
