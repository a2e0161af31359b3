"""Fixed-interval batches and epoch-millisecond batch keys.

A batch is named by its end: a message with timestamp ``m`` (epoch ms) belongs
to the batch ending at ``(floor(m / I) + 1) * I``, so a message exactly on a
boundary opens the next batch. The arithmetic stays in exact 64-bit integers.
"""

from pyspark.sql import Column, functions as F


def check_interval(interval_ms: int) -> int:
    interval_ms = int(interval_ms)
    if interval_ms <= 0 or interval_ms % 1000:
        raise ValueError(f"interval must be a positive whole number of seconds in ms, got {interval_ms}")
    return interval_ms


def epoch_ms(ts: Column) -> Column:
    """Timestamp to epoch milliseconds (UTC)."""
    return F.unix_millis(ts)


def batch_end_ms(ms: Column, interval_ms: int) -> Column:
    """Batch end for an epoch-ms column: ``(floor(ms / I) + 1) * I``."""
    i = F.lit(check_interval(interval_ms)).cast("bigint")
    return ms - F.pmod(ms, i) + i


def batch_time_ms(ts: Column, interval_ms: int) -> Column:
    """Batch end in epoch ms for a timestamp column."""
    return batch_end_ms(epoch_ms(ts), interval_ms)


def ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp, keeping millisecond precision."""
    return F.timestamp_millis(ms)
