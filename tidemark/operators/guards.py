"""Size-checked broadcasts and small driver-side reads.

A side is broadcast only after its row count has been measured and found under
a bound; above the bound the join stays a shuffle join, where adaptive query
execution splits skewed partitions.
"""

from pyspark.sql import DataFrame, functions as F

# Largest number of rows broadcast to every executor (start positions, batch
# lists and similar tables whose size follows the number of log partitions).
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast when its measured ``rows`` fit under ``limit``."""
    return F.broadcast(df) if rows <= limit else df
