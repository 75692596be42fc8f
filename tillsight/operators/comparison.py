"""Compare per-segment models with a global model trained on all customers.

*Results* have one row per ``scheme``, ``balanced``, ``segment_id`` and ``model_type``. Metrics are
macro-averaged: undefined values are skipped, and segments have equal weight regardless of size.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numeric import percentage, stable_mean
from tillsight.functions.ranking import rank_descending
from tillsight.operators.metrics import METRICS
from tillsight.operators.models.experiments import BEST_MODEL_TYPE, MODEL_TYPES

# Scheme name for models trained on all customers.
GLOBAL = "global"


class ApproachNames(NamedTuple):
    """Report labels for the two global approaches, and the suffix appended to scheme names."""

    global_plain: str
    global_balanced: str
    suffix: str


# Approach labels for the ranked comparison (long) and the table of F1 by model type (short).
LONG_NAMES = ApproachNames(
    "No Clustering (Original)", "No Clustering (Balanced)", " + Balanced"
)
SHORT_NAMES = ApproachNames("Global (no SMOTE)", "Global + SMOTE", " + SMOTE")


def segment_averages(results: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Average per-segment model metrics and rank by F1, separately with and without rebalancing."""
    means = [F.avg(name).alias(name) for name in METRICS]
    groups = results.filter(F.col("scheme") != GLOBAL).groupBy("balanced", *group_cols)
    averages = groups.agg(F.count("*").alias("n_segments"), *means)
    return averages.withColumn(
        "f1_rank", rank_descending("f1_score", group_cols, ["balanced"])
    )


def with_approach(results: DataFrame, names: ApproachNames = LONG_NAMES) -> DataFrame:
    """Filter to global and rebalanced per-segment results, and add an ``approach`` label."""
    is_global = F.col("scheme") == GLOBAL
    is_balanced = F.col("balanced")
    approach = (
        F.when(is_global & is_balanced, names.global_balanced)
        .when(is_global, names.global_plain)
        .otherwise(F.concat("scheme", F.lit(names.suffix)))
    )
    return results.filter(is_global | is_balanced).withColumn("approach", approach)


def compare_approaches(results: DataFrame) -> DataFrame:
    """Return mean F1 and ROC AUC per approach and model type, ranked by F1."""
    groups = with_approach(results).groupBy("approach", "model_type")
    means = groups.agg(
        *(stable_mean(F.col(name)).alias(name) for name in ("f1_score", "roc_auc"))
    )
    return means.withColumn(
        "f1_rank", rank_descending("f1_score", ["approach", "model_type"])
    )


def f1_table(results: DataFrame) -> DataFrame:
    """Pivot each approach's mean F1 by model type, and rank by the ``BEST_MODEL_TYPE`` score."""
    groups = with_approach(results, SHORT_NAMES).groupBy("approach")
    pivoted = groups.pivot("model_type", list(MODEL_TYPES)).agg(F.avg("f1_score"))
    return pivoted.withColumn("f1_rank", rank_descending(BEST_MODEL_TYPE, ["approach"]))


def f1_gains(results: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top rebalanced per-segment configurations and F1 gains over the global baseline."""
    groups = results.filter("balanced").groupBy("scheme", "model_type")
    means = groups.agg(F.avg("f1_score").alias("f1_score"))
    is_baseline = (F.col("scheme") == GLOBAL) & (F.col("model_type") == BEST_MODEL_TYPE)
    baseline = F.max(F.when(is_baseline, F.col("f1_score"))).over(Window.partitionBy())
    return (
        means.withColumn("baseline_f1", baseline)
        .filter(F.col("scheme") != GLOBAL)
        .withColumn("f1_gain", F.col("f1_score") - F.col("baseline_f1"))
        .withColumn("gain_pct", percentage(F.col("f1_gain"), F.col("baseline_f1")))
        .withColumn("f1_rank", rank_descending("f1_score", ["scheme", "model_type"]))
        .filter(F.col("f1_rank") <= top_n)
    )
