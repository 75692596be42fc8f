"""Rebalancing training sets: SMOTE oversampling, then the removal of Tomek links.

All segments are rebalanced in the same jobs, and neighbours never come from another segment.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numeric import as_doubles
from tillsight.functions.seeded import random_fraction
from tillsight.operators.neighbours import nearest_neighbours
from tillsight.operators.splitting import (
    MODEL_FEATURES,
    shuffle_within_classes,
    minority_class_size,
)
from tillsight.runtime import checkpoint_dataframe, task_count
from tillsight.settings import SEED

SMOTE_NEIGHBOURS = 5
TOMEK_LINK_DECIMALS = 6

# Identifies a row once synthetic ones have been added.
ROW_KEY = ("customer_id", "copy_no")

# A very rare class needs very many copies per example; they are made in batches across tasks.
COPIES_PER_BATCH = 10_000


def oversample(
    examples: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    by: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Add synthetic examples of each segment's smaller class until both classes are equally large.

    A synthetic row has the ``customer_id`` of its base and a ``copy_no`` from 1. It lies ``gap`` of
    the way to ``neighbour_id``, one of the base's five nearest of its class (Chawla et al., 2002).
    Real rows have ``copy_no`` 0. A class of one example has no neighbours and stays as it is.
    """
    return _oversample(examples, features, by, seed).drop("can_balance")


def flag_tomek_links(
    examples: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    by: Sequence[str] = (),
    key: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Add each row's ``nearest`` other row, and ``removed`` if the two form a Tomek link.

    They do if they are each other's nearest and differ in their label.
    """
    paired = nearest_neighbours(
        examples, features, 1, key=key, by=by, decimals=TOMEK_LINK_DECIMALS
    )
    paired = paired.withColumn("nearest", F.get("neighbours", 0)).drop("neighbours")
    ends = F.struct(*key), F.struct(*(f"nearest.{name}" for name in key))
    # At most two rows name the same pair, however many choose the same neighbour.
    pair = Window.partitionBy(*by, F.least(*ends), F.greatest(*ends))
    linked = F.min("will_return").over(pair) != F.max("will_return").over(pair)
    return paired.withColumn("removed", linked)


def rebalance(
    examples: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    by: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """The rows of ``oversample`` with ``removed`` marking links. The rest is the balanced set."""
    rows = checkpoint_dataframe(_oversample(examples, features, by, seed))
    linked = flag_tomek_links(rows, features, by, ROW_KEY)
    removed = F.col("removed") & F.col("can_balance")
    return linked.withColumn("removed", removed).drop("nearest", "can_balance")


def class_counts(rebalanced: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The size of each class before and after rebalancing."""
    return rebalanced.groupBy(*by, "will_return").agg(
        F.expr("count_if(copy_no = 0) AS n_before"),
        F.expr("count_if(NOT removed) AS n_after"),
    )


def _oversample(
    examples: DataFrame, features: Sequence[str], by: Sequence[str], seed: int
) -> DataFrame:
    examples = examples.select(*by, "customer_id", *as_doubles(features), "will_return")
    planned = checkpoint_dataframe(_with_synthetic_counts(examples, by, seed))
    rare = planned.filter("is_rare")
    bases = nearest_neighbours(rare, features, SMOTE_NEIGHBOURS, by=by, carry=features)
    tasks = task_count(examples.sparkSession, planned.count())

    choice = F.floor(
        random_fraction(seed, "neighbour", *ROW_KEY) * F.size("neighbours")
    )
    synthetic = (
        _explode_copies(bases, tasks)
        .withColumn("to", F.get("neighbours", choice.cast("int")))
        .withColumn("neighbour_id", F.col("to.customer_id"))
        .withColumn("gap", random_fraction(seed, "gap", *ROW_KEY))
        .withColumns({f: F.expr(f"`{f}` + gap * (to.`{f}` - `{f}`)") for f in features})
    )
    real = planned.withColumn("copy_no", F.lit(0))
    return real.unionByName(synthetic, allowMissingColumns=True).select(
        *by, *ROW_KEY, "neighbour_id", "gap", *features, "will_return", "can_balance"
    )


def _with_synthetic_counts(
    examples: DataFrame, by: Sequence[str], seed: int
) -> DataFrame:
    """Add whether the example ``is_rare`` in its segment, and its number of ``copies``.

    Every rare example is a base equally often, and the first few in a random order once more.
    """
    share_of_missing = "missing DIV smaller + int(place < missing % smaller)"
    return (
        shuffle_within_classes(examples, by, seed, "bases")
        .withColumn("smaller", minority_class_size())
        .selectExpr("*", "n - 2 * smaller AS missing", "smaller >= 2 AS can_balance")
        .selectExpr("*", "will_return = int(2 * n_returned < n) AS in_smaller")
        .withColumn("is_rare", F.expr("can_balance AND missing > 0 AND in_smaller"))
        .withColumn("copies", F.expr(f"if(is_rare, {share_of_missing}, 0)"))
        .select(*examples.columns, "can_balance", "is_rare", "copies")
    )


def _explode_copies(bases: DataFrame, tasks: int) -> DataFrame:
    """Each base as often as it has ``copies``, with ``copy_no`` from 1."""
    last_copy = f"least(first_copy + {COPIES_PER_BATCH - 1}, copies)"
    return (
        bases.filter("copies > 0")
        .selectExpr(
            "*", f"explode(sequence(1, copies, {COPIES_PER_BATCH})) AS first_copy"
        )
        .repartition(tasks, "customer_id", "first_copy")
        .selectExpr(
            "*", f"explode(sequence(int(first_copy), int({last_copy}))) AS copy_no"
        )
    )
