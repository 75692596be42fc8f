"""Exact, reproducible stratified train/test splits for any number of segments at once.

*Examples* are rows with a ``customer_id`` that is unique within their segment and a label
``will_return`` of 0 or 1. The ``by`` columns form the segment key and must not be null.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numeric import all_finite
from tillsight.functions.seeded import random_bits
from tillsight.settings import SEED, TEST_FRACTION

MODEL_FEATURES = ("recency", "frequency", "monetary")

# Hash each class into 2^12 buckets so that no single task has to sort an entire class.
BUCKET_BITS = 12


def get_valid_examples(
    customers: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return the customers with a valid label and finite features."""
    valid = customers.filter(F.col("will_return").isin(0, 1) & all_finite(features))
    return valid.select("customer_id", *features, "will_return")


def shuffle_within_classes(
    examples: DataFrame, by: Sequence[str], seed: int, salt: str
) -> DataFrame:
    """Add ``place``, a random zero-based rank within the class, and the segment counts ``n`` and
    ``n_returned``.

    Rows are ordered by a seeded hash whose leading bits define evenly sized buckets. A row's rank
    is its rank within its bucket plus the row count of all preceding buckets.
    """
    hashed = examples.withColumn("_draw", random_bits(seed, salt, "customer_id"))
    hashed = hashed.withColumn("_bucket", F.shiftright("_draw", 64 - BUCKET_BITS))
    bucket_keys = [*by, "will_return", "_bucket"]
    segment_window = Window.partitionBy(*by)
    cumulative_window = Window.partitionBy(*by, "will_return").orderBy("_bucket")
    bucket_size = F.col("count")
    buckets = hashed.groupBy(*bucket_keys).count()
    buckets = buckets.select(
        *bucket_keys,
        F.sum(bucket_size).over(segment_window).alias("n"),
        F.sum(bucket_size * F.col("will_return"))
        .over(segment_window)
        .alias("n_returned"),
        (F.sum(bucket_size).over(cumulative_window) - bucket_size).alias("_before"),
    )
    row_num = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_draw", "customer_id")
    )
    class_rank = (F.col("_before") + row_num - 1).alias("place")
    # The window already requires a shuffle by bucket, so the join shares that shuffle.
    joined = hashed.join(buckets.hint("shuffle_hash"), bucket_keys)
    return joined.select(*examples.columns, class_rank, "n", "n_returned")


def minority_class_size() -> Column:
    """Return the minority class size, computed from ``n`` and ``n_returned``."""
    return F.expr("least(n_returned, n - n_returned)")


def with_split_sizes(counts: DataFrame, test_share: float = TEST_FRACTION) -> DataFrame:
    """Add ``status``, ``n_train`` and ``n_test``, computed from ``n`` and ``n_returned``.

    A segment needs at least two examples per class to be split (status "ok"). Otherwise its status
    is "single_class" or "too_few" and both sizes are null. The test size is rounded up, but capped
    to leave one training example per class.
    """
    if not 0 < test_share < 1:
        raise ValueError("the test share must lie between 0 and 1")
    # Use an exact fraction: in floating point, 7% of 100 is slightly over 7 and would round up.
    numerator, denominator = (
        Fraction(test_share).limit_denominator(1_000_000).as_integer_ratio()
    )
    target_size = F.expr(
        f"least((n * {numerator} + {denominator - 1}) DIV {denominator}, n - 2)"
    )
    n_minority = minority_class_size()
    status = (
        F.when(n_minority == 0, "single_class")
        .when(n_minority == 1, "too_few")
        .otherwise("ok")
    )
    n_test = F.when(n_minority >= 2, target_size)
    return counts.withColumns(
        {"status": status, "n_train": F.col("n") - n_test, "n_test": n_test}
    )


def split_plan(
    examples: DataFrame, by: Sequence[str], test_share: float = TEST_FRACTION
) -> DataFrame:
    """Return one row per segment with its split status and train/test sizes."""
    counts = examples.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("will_return") == 1).alias("n_returned"),
    )
    return with_split_sizes(counts, test_share)


def split_examples(
    examples: DataFrame,
    by: Sequence[str] = (),
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add the segment's ``status`` and an ``is_test`` flag, stratified by label.

    Segments that cannot be split have no test rows.
    """
    ranked = with_split_sizes(
        shuffle_within_classes(examples, by, seed, "split"), test_share
    )
    proportional = "rint(n_returned / n * n_test)"
    positive_quota = (
        f"greatest(least({proportional}, n_returned - 1), n_returned + 1 - n_train)"
    )
    quota = f"if(will_return = 1, {positive_quota}, n_test - {positive_quota})"
    return ranked.select(
        *examples.columns,
        "status",
        F.expr(f"status = 'ok' AND place < {quota}").alias("is_test"),
    )
