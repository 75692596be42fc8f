"""Join helpers optimised for one small side, with fallbacks for large inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numeric import all_of
from tillsight.runtime import checkpoint_dataframe, task_count

MAX_BROADCAST_BYTES = 64 * 2**20
FINGERPRINT_BYTES = 16
SALTS = 32


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    row_bytes: int = 256,
) -> DataFrame:
    """Left-join ``df`` to a lookup table with one row per key, each about ``row_bytes`` in size.

    The lookup is counted first and, if small enough, broadcast to avoid shuffling ``df``.
    Otherwise the join is salted on the ``spread_by`` columns to spread hot keys across partitions.
    With no join keys, the lookup must have at most one row, which is attached to every input row.
    """
    lookup = checkpoint_dataframe(lookup)
    if not keys:
        lookup_row = lookup.select(F.struct("*")).scalar()
        return df.select("*", F.inline_outer(F.array(lookup_row)))
    if lookup.count() * row_bytes <= MAX_BROADCAST_BYTES:
        return broadcast_join(df, lookup, keys, "left")
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    salted = df.withColumn("_salt", F.pmod(F.hash(*spread_by), F.lit(SALTS)))
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], "left").drop("_salt")


def broadcast_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join on ``keys`` to a lookup table that is small enough to broadcast.

    Broadcasting on a string or composite key costs up to 64 MB even for a few rows, versus about
    1 MB for a single numeric key. Rows are therefore joined on a hash, then compared on full keys.
    """
    left_keys = [F.col(key) for key in keys]
    key_aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    right_keys = [F.col(name) for name in key_aliases.values()]
    cast_keys = (
        key.try_cast(field.dataType)
        for key, field in zip(right_keys, df.select(left_keys).schema)
    )
    # Use a range predicate, as Spark would add an equality predicate to the broadcast join key.
    keys_equal = all_of(
        left.between(right, right) for left, right in zip(left_keys, right_keys)
    )
    join_condition = (F.xxhash64(*left_keys) == F.xxhash64(*cast_keys)) & keys_equal
    left_df = df.select(*left_keys, *(f"`{name}`" for name in df.drop(*keys).columns))
    # Re-alias every column to avoid ambiguous references when the same lookup is joined twice.
    right_df = F.broadcast(
        lookup.toDF(*(key_aliases.get(name, name) for name in lookup.columns))
    )
    return left_df.join(right_df, join_condition, how).drop(*key_aliases.values())


def shuffle_join(
    left: DataFrame, right: DataFrame, key: str, n_rows: int, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with the input, up to about ``n_rows`` rows each.

    By default, Spark broadcasts a side it estimates to be small via the driver, and sorts larger
    ones in a fixed number of partitions. Here both sides are repartitioned according to ``n_rows``.
    """
    n_partitions = task_count(left.sparkSession, n_rows)
    return left.repartition(n_partitions, key).join(
        right.repartition(n_partitions, key).hint("merge"), key, how
    )


def null_safe_anti_join(
    df: DataFrame, existing: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return rows of ``df`` with no match in ``existing`` on ``columns``, treating nulls as equal.

    ``df`` is usually much smaller than ``existing``. In that case its row hashes are broadcast to
    pre-filter ``existing`` before the exact comparison, which avoids shuffling the full table.
    ``df`` is scanned three times, so pass a materialised DataFrame.
    """
    if df.count() * FINGERPRINT_BYTES <= MAX_BROADCAST_BYTES:
        row_hashes = F.broadcast(df.select(F.xxhash64(*columns).alias("_print")))
        existing = existing.join(
            row_hashes, F.xxhash64(*columns) == F.col("_print"), "left_semi"
        )
    existing_keys = (
        existing.select(*columns).distinct().select(F.struct("*").alias("_row"))
    )
    return df.join(existing_keys, F.struct(*columns) == F.col("_row"), "left_anti")
