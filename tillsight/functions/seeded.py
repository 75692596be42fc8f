"""Deterministic pseudorandom values derived by hashing a row's key.

``rand()`` depends on how rows are partitioned and may change when a task is retried. These values
depend only on the seed, the salt and the key, so results are reproducible on any cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(seed: int, salt: str, *key: str | Column) -> Column:
    """Return a uniformly distributed 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key)


def random_fraction(seed: int, salt: str, *key: str | Column) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return F.shiftrightunsigned(random_bits(seed, salt, *key), 11) / 2.0**53
