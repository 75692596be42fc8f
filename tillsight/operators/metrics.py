"""Exact evaluation metrics, computed for many models at once.

*Predictions* are rows with the true class ``actual`` and ``score``, the probability of class 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.copies import distinct_rows

THRESHOLD = 0.5
CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
METRICS = ("accuracy", "precision_score", "recall_score", "f1_score", "roc_auc")

# Display names of the two classes in reports.
CLASS_NAMES = ("Not Return (0)", "Will Return (1)")

# Ranking is hierarchical: scores within narrow bands, narrow bands within wide bands, then wide
# bands overall. This caps each sort at a few million distinct values, regardless of score skew.
_NARROW_BAND = f"coalesce(floor(ln(score) * {2**32}), {-(2**43)})"
_WIDE_BAND = "shiftright(narrow_band, 21)"


def get_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return deduplicated rows with a known label and a valid probability. Supports streaming."""
    return distinct_rows(
        predictions.filter("actual IN (0, 1) AND score BETWEEN 0 AND 1")
    )


def with_predicted(scored: DataFrame) -> DataFrame:
    """Add ``predicted``: 1 if the score is above the threshold, else 0."""
    return scored.withColumn("predicted", (F.col("score") > THRESHOLD).cast("int"))


def confusion_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count true and false positives and negatives per group. Supports streaming."""
    conditions = {"tp": (1, ">"), "fp": (0, ">"), "fn": (1, "<="), "tn": (0, "<=")}
    counts = [
        F.expr(f"count_if(actual = {actual} AND score {op} {THRESHOLD}D) AS {name}")
        for name, (actual, op) in conditions.items()
    ]
    return predictions.groupBy(*by).agg(*counts)


def sum_confusion_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum confusion counts across segments."""
    return counts.groupBy(*by).agg(*_sum_columns(*CONFUSION_COUNTS))


def _sum_columns(*columns: str) -> list[Column]:
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def _class_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, str]:
    ratios = {
        "precision_score": (tp_col, f"{tp_col} + {fp_col}"),
        "recall_score": (tp_col, f"{tp_col} + {fn_col}"),
        "f1_score": (f"2 * {tp_col}", f"2 * {tp_col} + {fp_col} + {fn_col}"),
    }
    return {name: _safe_divide_sql(*operands) for name, operands in ratios.items()}


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def with_threshold_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy and class 1's precision, recall and F1. A zero denominator gives 0."""
    accuracy = _safe_divide_sql("tp + tn", "tp + fp + fn + tn")
    metrics = {"accuracy": accuracy, **_class_metrics("tp", "fp", "fn")}
    return counts.selectExpr(
        "*", *(f"{formula} AS {name}" for name, formula in metrics.items())
    )


def binary_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class, distinct-score and confusion counts and all metrics, including exact ROC AUC.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting half. These pairs (``wins``, the Mann-Whitney U statistic) are counted within
    score bands and then across bands, so no single task sorts all of a model's scores.
    """
    aggregated = predictions.groupBy(*by, "score").agg(
        F.expr("count_if(actual = 1) AS n_positive"),
        F.expr("count_if(actual = 0) AS n_negative"),
    )
    aggregated = aggregated.selectExpr(
        "*",
        "1L AS n_scores",
        f"if(score > {THRESHOLD}D, n_positive, 0) AS tp",
        f"if(score > {THRESHOLD}D, n_negative, 0) AS fp",
        "n_positive / 2 * n_negative AS wins",
        f"{_NARROW_BAND} AS narrow_band",
    ).selectExpr("*", f"{_WIDE_BAND} AS wide_band")

    bands = ["wide_band", "narrow_band", "score"]
    sum_exprs = _sum_columns("n_positive", "n_negative", "n_scores", "tp", "fp")
    while bands:
        order_col = bands.pop()
        cum_negatives = F.sum("n_negative").over(
            Window.partitionBy(*by, *bands).orderBy(order_col)
        )
        wins = F.expr(
            "sum(wins + double(n_positive) * (up_to_here - n_negative)) AS wins"
        )
        aggregated = (
            aggregated.withColumn("up_to_here", cum_negatives)
            .groupBy(*by, *bands)
            .agg(*sum_exprs, wins)
        )

    counts = aggregated.selectExpr(
        "* EXCEPT (wins)",
        "n_positive + n_negative AS n_tested",
        "n_positive - tp AS fn",
        "n_negative - fp AS tn",
        "try_divide(wins, double(n_positive) * n_negative) AS roc_auc",
    )
    return with_threshold_metrics(counts)


def confusion_cells(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot each confusion matrix into four rows, each with its share of the actual class."""
    stack_expr = """stack(4, 0, 0, tn, tn + fp, 0, 1, fp, tn + fp, 1, 0, fn, fn + tp, 1, 1, tp, fn + tp)
               AS (actual, predicted, n, n_actual)"""
    shares = F.try_divide("n", "n_actual")
    return (
        counts.selectExpr(*by, stack_expr)
        .withColumn("share_of_actual", shares)
        .drop("n_actual")
    )


def class_report(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus their averages and the accuracy."""
    negative = _class_metrics("tn", "fn", "fp")
    positive = _class_metrics("tp", "fp", "fn")
    total = "tp + fp + fn + tn"
    macro = [f"({negative[m]} + {positive[m]}) / 2" for m in negative]
    weighted = [
        _safe_divide_sql(
            f"(tn + fp) * {negative[m]} + (tp + fn) * {positive[m]}", total
        )
        for m in negative
    ]
    rows = {
        CLASS_NAMES[0]: [*negative.values(), "tn + fp"],
        CLASS_NAMES[1]: [*positive.values(), "tp + fn"],
        "accuracy": ["NULL", "NULL", _safe_divide_sql("tp + tn", total), total],
        "macro avg": [*macro, total],
        "weighted avg": [*weighted, total],
    }
    values = ", ".join(f"'{name}', {', '.join(row)}" for name, row in rows.items())
    return counts.selectExpr(
        *by,
        f"stack({len(rows)}, {values}) AS (row_name, {', '.join(negative)}, support)",
    )
