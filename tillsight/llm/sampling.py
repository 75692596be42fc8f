"""Deterministic, size-limited sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_RANGE = 2**40


def hash_sample(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``key_cols``, or all rows if within the limit.

    A pre-filter reduces the input to slightly more than ``limit`` rows to keep the sort small.
    """
    key_hash = F.pmod(F.xxhash64(*key_cols), F.lit(HASH_RANGE))
    fraction = (1.2 * limit + 100) / max(df.count(), 1)
    return df.filter(key_hash < fraction * HASH_RANGE).orderBy(key_hash).limit(limit)
