"""Jobs that evaluate and compare models from their logged test-set predictions."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.ranking import rank_descending
from tillsight.operators import comparison, metrics
from tillsight.sources.tables import read_table

EXPERIMENT_KEYS = ("scheme", "balanced", "model_type")
SEGMENT_MODEL_KEYS = ("scheme", "balanced", "segment_id", "model_type")


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.get_valid_predictions(read_table(spark, data_dir, "score_log"))


def _compute_segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binary_metrics(
        _read_predictions(spark, data_dir), SEGMENT_MODEL_KEYS
    )


def _compute_segment_metrics_without_auc(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    counts_df = metrics.confusion_counts(
        _read_predictions(spark, data_dir), SEGMENT_MODEL_KEYS
    )
    return metrics.with_threshold_metrics(counts_df)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every logged model's test metrics per segment, and rank each segment's models.

    One row per segment and model, with confusion counts, accuracy, precision, recall, F1 and the
    exact ROC AUC. Predictions are deduplicated; those with invalid labels or scores are dropped.
    """
    f1_rank = rank_descending(
        "f1_score", ["model_type"], within=SEGMENT_MODEL_KEYS[:-1]
    )
    ranked_df = _compute_segment_metrics(spark, data_dir).withColumn("f1_rank", f1_rank)
    return ranked_df.selectExpr(
        *SEGMENT_MODEL_KEYS,
        "n_tested AS n",
        *metrics.CONFUSION_COUNTS,
        *metrics.METRICS,
        "f1_rank"
    )


def pooled_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's exact ROC AUC, pooling test predictions across segments.

    An experiment is a combination of scheme, model type and rebalancing flag. Unlike a mean over
    segments, the pooled AUC shows whether scores are comparable across segments.
    """
    pooled_df = metrics.binary_metrics(
        _read_predictions(spark, data_dir), EXPERIMENT_KEYS
    )
    return pooled_df.select(
        *EXPERIMENT_KEYS, "n_positive", "n_negative", "n_scores", "roc_auc"
    )


def avg_by_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each model type's per-segment metrics over all schemes, and rank the model types.

    Global models are excluded. Segments are weighted equally, regardless of size.
    """
    return comparison.segment_averages(
        _compute_segment_metrics(spark, data_dir), ["model_type"]
    )


def avg_by_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the per-segment metrics by scheme and model type, and rank the combinations.

    The ranking by mean F1 shows which segmentation to use with which model.
    """
    return comparison.segment_averages(
        _compute_segment_metrics(spark, data_dir), ["scheme", "model_type"]
    )


def approach_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the global models with the rebalanced per-segment models on F1 and ROC AUC.

    One row per approach and model type, ranked by F1. Shows whether segmentation improves model
    performance.
    """
    return comparison.compare_approaches(_compute_segment_metrics(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a pivot table of mean F1 by approach and model type.

    One row per approach and one column per model type, ranked by the deep boosting F1.
    """
    return comparison.f1_table(_compute_segment_metrics_without_auc(spark, data_dir))


def delta_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten per-segment experiments, with their F1 gain over the global model.

    Only rebalanced models are included. The baseline is global deep boosting, and gains may be
    negative.
    """
    return comparison.f1_gains(_compute_segment_metrics_without_auc(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's confusion matrix, pooled across segments.

    Four rows per experiment, each with its count and its proportion of the actual class.
    """
    counts_df = metrics.confusion_counts(
        _read_predictions(spark, data_dir), EXPERIMENT_KEYS
    )
    return metrics.confusion_cells(counts_df, EXPERIMENT_KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support by experiment, pooled across segments.

    Five rows per experiment: the two classes, their macro and weighted averages, and the accuracy,
    which is stored in the ``f1_score`` column.
    """
    counts_df = metrics.confusion_counts(
        _read_predictions(spark, data_dir), EXPERIMENT_KEYS
    )
    return metrics.class_report(counts_df, EXPERIMENT_KEYS)
