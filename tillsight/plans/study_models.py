"""End-to-end jobs that train and evaluate repurchase models from invoice lines."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import timestamp_ntz_literal
from tillsight.operators import metrics, rfmt
from tillsight.operators.cleaning import valid_lines
from tillsight.operators.models.cluster_model import SCORE_COLUMNS, ClusterModel
from tillsight.operators.models.experiments import BEST_MODEL_TYPE, Experiment
from tillsight.operators.models.logistic import fit_logistic, score_logistic
from tillsight.operators.segments import SEGMENT_KEY
from tillsight.operators.splitting import MODEL_FEATURES, split_plan
from tillsight.plans.evaluation import EXPERIMENT_KEYS
from tillsight.plans.inputs import Purchases
from tillsight.plans.study import (
    MODELLED_METHODS,
    OBSERVATION_MODEL_FEATURES,
    Study,
    expand_balancing_variants,
    compute_pooled_confusion_matrix,
    save_global_results,
    save_segment_results,
)
from tillsight.reporting import log_summary
from tillsight.runtime import (
    checkpoint_dataframe,
    run_concurrently,
    create_small_dataframe,
)
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.outputs import Outputs
from tillsight.sources.tables import conform_to_schema, read_table

_FORWARD_SCHEMA = "customer_id bigint, cluster int, cluster_score double, global_score double, actual int"


def _prepare_global_experiment(
    spark: SparkSession, data_dir: str, balanced: bool, settings: Settings
) -> Experiment:
    examples = Purchases.read(spark, data_dir, settings.forecast_days).examples
    log_summary(
        "Whether both classes can be split",
        split_plan(examples, [], settings.test_share),
    )
    return Experiment.prepare(
        examples, OBSERVATION_MODEL_FEATURES, balanced=balanced, settings=settings
    )


def _has_both_classes(examples: DataFrame) -> bool:
    return examples.select("will_return").distinct().count() == 2


def global_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and evaluate four global repurchase models and save the results.

    Returns one row per model type, with its confusion counts and metrics on a shared test set,
    ranked by F1. This is the baseline for the per-cluster models. The result is empty unless both
    classes have enough rows for a train/test split.
    """
    experiment = _prepare_global_experiment(
        spark, data_dir, balanced=False, settings=settings
    )
    return save_global_results(
        Outputs(spark, output_dir), experiment.results(), balanced=False
    )


def global_baseline_balanced(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train four global repurchase models on rebalanced data and save their test results.

    Uses the same test set as ``global_baseline``, so any difference is due to rebalancing.
    ``n_fit`` is the number of rows used to fit the model.
    """
    experiment = _prepare_global_experiment(
        spark, data_dir, balanced=True, settings=settings
    )
    log_summary(
        "Training classes before and after rebalancing", experiment.class_counts()
    )
    return save_global_results(
        Outputs(spark, output_dir), experiment.results(), balanced=True
    )


def cluster_based_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster customers with three methods, evaluate four models per cluster and save the results.

    Returns one row per clustering method, cluster and model type. A cluster that cannot be split
    into train and test sets gets a single row, with the reason in ``model_type``.
    """
    study = Study.read(spark, data_dir, MODELLED_METHODS, settings)
    results = study.segment_experiment(balanced=False).results()
    return save_segment_results(Outputs(spark, output_dir), results, balanced=False)


def cluster_based_models_balanced(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster customers, train four models per cluster on rebalanced data and save test results.

    Uses the same clusters and test sets as ``cluster_based_models``. ``n_fit`` is the number of
    rows used to fit the model.
    """
    study = Study.read(spark, data_dir, MODELLED_METHODS, settings)
    results = study.segment_experiment(balanced=True).results()
    return save_segment_results(Outputs(spark, output_dir), results, balanced=True)


def study_score_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save all of the study's test predictions in the schema that the evaluation jobs expect.

    ``score_log`` has one row per test customer, scheme ("global" or a clustering method) and model
    type, with and without rebalancing. Segments that cannot be split go to ``untrained_segments``.
    Each experiment's pooled results are saved as ``confusion_matrices`` and ``class_reports``.
    """
    outputs = Outputs(spark, output_dir)
    study = Study.read(spark, data_dir, MODELLED_METHODS, settings)
    examples = study.global_examples().unionByName(study.segment_examples())
    group_keys = [*SEGMENT_KEY, "balanced"]
    balanced = F.col("balanced")
    experiment = Experiment.prepare(
        expand_balancing_variants(examples),
        OBSERVATION_MODEL_FEATURES,
        group_keys,
        balanced,
        settings,
    )
    score_log = outputs.save(
        "score_log", conform_to_schema(experiment.predictions(), "score_log")
    )

    def export_and_log(name: str, title: str, summary: DataFrame) -> None:
        log_summary(title, outputs.export(name, summary).orderBy(summary.columns))

    untrained = (
        split_plan(examples, SEGMENT_KEY)
        .filter("status != 'ok'")
        .drop("n_train", "n_test")
    )
    counts = checkpoint_dataframe(metrics.confusion_counts(score_log, EXPERIMENT_KEYS))
    matrices = metrics.confusion_cells(counts, EXPERIMENT_KEYS)
    class_reports = metrics.class_report(counts, EXPERIMENT_KEYS)
    run_concurrently(
        spark,
        lambda: export_and_log(
            "untrained_segments", "Segments that cannot be trained", untrained
        ),
        lambda: export_and_log(
            "confusion_matrices", "Pooled confusion matrix of every set-up", matrices
        ),
        lambda: export_and_log(
            "class_reports", "Metrics per class of every set-up", class_reports
        ),
    )
    return score_log


def best_model_confusion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the pooled confusion matrix of the rebalanced per-cluster deep boosting models.

    Returns four rows, one per actual and predicted class. Pooling weights test customers equally,
    whereas a macro average weights clusters equally. Uses ``settings.method`` (k-means by default).
    """
    study = Study.read(spark, data_dir, [settings.method], settings)
    experiment = study.segment_experiment(balanced=True)
    return compute_pooled_confusion_matrix(
        metrics.confusion_counts(experiment.predictions([BEST_MODEL_TYPE]), [])
    )


def leak_free_cluster_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run cluster-then-predict with clusters fitted on the observation period only.

    Clustering on the full history leaks purchases from the forecast window, which inflates the
    per-cluster models' metrics. These scores reflect the expected performance on unseen data.
    """
    study = Study.read(
        spark, data_dir, [settings.method], replace(settings, leak_free=True)
    )
    scores = study.segment_experiment(balanced=True).scores(BEST_MODEL_TYPE)
    return scores.selectExpr(
        "customer_id", "will_return", "segment_id AS cluster", "is_test", "score"
    )


def score_next_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the logistic model on the last labelled window, save it, and score all customers.

    Returns each current customer's purchase probability for the next window, based on their full
    history. The result is empty unless the labelled window contains both classes.
    """
    purchases = Purchases.read(spark, data_dir, settings.forecast_days)
    examples = purchases.examples.withColumnRenamed("monetary_past", "monetary")
    has_both_classes = _has_both_classes(examples)

    outputs = Outputs(spark, output_dir)
    model = outputs.save(
        "repurchase_model", fit_logistic(examples).filter(F.lit(has_both_classes))
    )
    scores = score_logistic(
        purchases.features.select("customer_id", *MODEL_FEATURES), model
    )
    return outputs.save(
        "next_window_scores", metrics.with_predicted(scores.dropna(subset="score"))
    )


def cluster_model_forward_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save a cluster-then-predict model, score all current customers and evaluate it on the feed.

    The model is trained on the entire last labelled window and reloaded before scoring. Returns
    each customer's ``cluster``, purchase probabilities from the per-cluster and global models, and
    the ``actual`` outcome from the invoice feed. The feed is used only for evaluation. The result
    is empty unless the labelled window contains both classes.
    """
    outputs = Outputs(spark, output_dir)
    purchases = Purchases.read(spark, data_dir, settings.forecast_days)
    examples = purchases.examples.withColumnRenamed("monetary_past", "monetary")
    if not _has_both_classes(examples):
        return outputs.save(
            "forward_scores", create_small_dataframe(spark, [], _FORWARD_SCHEMA)
        )
    ClusterModel.fit(examples, settings).save(outputs)
    scores = ClusterModel.load(outputs).score(purchases.features)

    feed = valid_lines(read_table(spark, data_dir, "invoice_feed"))
    window_start = timestamp_ntz_literal(
        rfmt.get_max_timestamp(purchases.totals, "last_ts")
    )
    labelled_scores = scores.join(
        rfmt.get_returning_customers(feed, window_start, settings.forecast_days),
        "customer_id",
        "left",
    )
    labelled_scores = labelled_scores.selectExpr(
        *scores.columns, "coalesce(will_return, 0) AS actual"
    )
    saved_df = outputs.save("forward_scores", labelled_scores)

    predictions = saved_df.unpivot("actual", list(SCORE_COLUMNS), "model", "score")
    results = metrics.binary_metrics(predictions, ["model"]).select(
        "model", "f1_score", "roc_auc"
    )
    log_summary("Scores against the feed's outcomes", results.orderBy("model"))
    return saved_df
