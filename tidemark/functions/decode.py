"""Decode binary message keys and values as UTF-8 text.

Each maximal invalid byte sequence becomes U+FFFD (the Unicode "substitution of
maximal subparts"); nulls stay null, nothing is trimmed or normalised.
"""

from pyspark.sql import Column, functions as F


def utf8_text(col: Column) -> Column:
    return F.make_valid_utf8(col.cast("string"))


def decoded_message(log_cols=("topic", "partition", "offset")) -> list:
    """Columns of a decoded message: its position, then key and value as text."""
    return [F.col(c) for c in log_cols] + [
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
    ]
