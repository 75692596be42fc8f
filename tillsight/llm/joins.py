"""Join hints that avoid shuffling corpus text when the other table is small enough to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_VALUE = 16


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame of numeric columns if its estimated size is small enough.

    Larger inputs use a sort-merge join, where adaptive query execution splits skewed partitions.
    The estimate triggers a ``count()``, so pass a DataFrame that is cheap to read twice.
    """
    estimated_bytes = df.count() * len(df.columns) * BYTES_PER_VALUE
    return (
        F.broadcast(df) if estimated_bytes <= MAX_BROADCAST_BYTES else df.hint("merge")
    )
