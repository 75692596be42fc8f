"""End-to-end study pipeline, from export files to the comparison of all approaches."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import parse_date
from tillsight.operators import comparison, statistics
from tillsight.operators.clustering.segmentation import METHOD_NAMES
from tillsight.operators.comparison import GLOBAL, LONG_NAMES
from tillsight.operators.models.experiments import (
    BEST_MODEL_TYPE,
    MODEL_TYPES,
    Experiment,
)
from tillsight.operators.rfmt import FEATURES
from tillsight.operators.segments import SEGMENT_KEY
from tillsight.plans.charts import save_chart_data
from tillsight.plans.inputs import PURCHASE_COLUMNS, Purchases
from tillsight.plans.lines import clean_with_report, load_export_files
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
from tillsight.sources.exports import SEPARATOR, accepted_lines
from tillsight.sources.outputs import Outputs
from tillsight.sources.tables import table_path

APPROACHES = (
    LONG_NAMES.global_plain,
    LONG_NAMES.global_balanced,
    *(name + LONG_NAMES.suffix for name in MODELLED_METHODS.values()),
)


def run_study(
    spark: SparkSession,
    paths: Sequence[str],
    separator: str = SEPARATOR,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    chart_data: bool = False,
    date_format: str | None = None,
) -> DataFrame:
    """Run loading, cleaning, clustering, training and model comparison, saving each output table.

    Writes customer data to ``rfmt_features``, ``clustered_customers`` and ``train_data``; cluster
    summaries to ``cluster_metrics`` and ``cluster_profiles``; and model results to
    ``results_global_baseline``, ``results_global_baseline_smote``, ``results_cluster_based_smote``
    and ``approach_comparison``.

    Args:
        spark: Active Spark session.
        paths: Export file paths; see ``read_export_lines``.
        separator: Field delimiter of the export files.
        output_dir: Directory for the output tables.
        settings: Study settings, such as the seed and forecast days. The number of clusters is
            selected with the elbow method, falling back to ``n_clusters``.
        chart_data: Whether to also save the ``chart_*`` tables used by the standard charts.
        date_format: Spark datetime pattern, for dates not formatted like ``07.03.2023 09:05``.

    Returns:
        Mean F1 and ROC AUC per approach and model type, with the selected k and dataset row counts.
    """
    if settings.method not in MODELLED_METHODS:
        raise ValueError(
            f"a study trains no models within the clusters of {settings.method}"
        )
    outputs = Outputs(spark, output_dir)
    lines = accepted_lines(load_export_files(outputs, paths, separator))
    if date_format:
        lines = lines.withColumn(
            "invoice_date", parse_date(F.col("invoice_date"), date_format)
        )
    purchases = Purchases(
        clean_with_report(lines, PURCHASE_COLUMNS), settings.forecast_days
    )
    study = Study(purchases, METHOD_NAMES, replace(settings, choose_k=True))

    comparison_df, size_columns, *_ = run_concurrently(
        spark,
        lambda: _compare_models(study, outputs),
        lambda: _sizes(study),
        lambda: _describe_customers(study, outputs),
        lambda: _describe_clusters(study, outputs),
    )
    if chart_data:
        save_chart_data(study, outputs)
    return outputs.export(
        "approach_comparison", comparison_df.withColumns(size_columns)
    )


def full_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full study on the ``export_lines`` table in ``data_dir``.

    See ``run_study`` for the output tables and return value.
    """
    return run_study(
        spark, [table_path(data_dir, "export_lines")], SEPARATOR, output_dir, settings
    )


def _sizes(study: Study) -> dict[str, Column]:
    purchases = study.purchases
    tables = {
        "n_lines": purchases.clean,
        "n_customers": purchases.features,
        "n_observed": purchases.examples,
        "n_returned": purchases.examples.filter("will_return = 1"),
    }
    counts = {
        name: F.lit(table.count()).cast("bigint") for name, table in tables.items()
    }
    return {"k": F.lit(study.segmentation.k), **counts}


def _describe_customers(study: Study, outputs: Outputs) -> None:
    outputs.export("rfmt_features", study.purchases.features)
    outputs.export("train_data", study.train_data())
    log_summary(
        "Customer features", statistics.describe(study.purchases.features, FEATURES)
    )
    capped_customers = study.segmentation.customers
    log_summary(
        "Shape of the capped features",
        statistics.skew_and_kurtosis(capped_customers, FEATURES),
    )


def _describe_clusters(study: Study, outputs: Outputs) -> None:
    outputs.export("clustered_customers", study.segmentation.table())
    silhouettes = outputs.export("cluster_metrics", study.segmentation.silhouettes())
    log_summary("Estimated silhouette per method", silhouettes)
    log_summary(
        "Cluster sizes", study.segmentation.sizes().orderBy("algorithm", "cluster")
    )
    profiles = outputs.export("cluster_profiles", study.profiles(study.settings.method))
    log_summary(f"{METHOD_NAMES[study.settings.method]} cluster profiles", profiles)


def _compare_models(study: Study, outputs: Outputs) -> DataFrame:
    """Evaluate all approaches in one experiment, treating global models as two extra segments."""
    global_examples = expand_balancing_variants(study.global_examples())
    examples = global_examples.unionByName(
        study.segment_examples().withColumn("balanced", F.lit(True))
    )
    is_global = F.col("scheme") == GLOBAL
    is_balanced = F.col("balanced")
    experiment = Experiment.prepare(
        examples,
        OBSERVATION_MODEL_FEATURES,
        [*SEGMENT_KEY, "balanced"],
        is_balanced,
        study.settings,
    )
    results = checkpoint_dataframe(experiment.results())

    selected_results = results.filter(
        F.col("scheme") == MODELLED_METHODS[study.settings.method]
    )
    selected_results = selected_results.filter(F.col("model_type") == BEST_MODEL_TYPE)
    run_concurrently(
        outputs.spark,
        lambda: save_global_results(
            outputs, results.filter(is_global & ~is_balanced), balanced=False
        ),
        lambda: save_global_results(
            outputs, results.filter(is_global & is_balanced), balanced=True
        ),
        lambda: save_segment_results(
            outputs, results.filter(~is_global), balanced=True
        ),
        lambda: log_summary(
            "Confusion matrix of deep boosting in clusters",
            compute_pooled_confusion_matrix(selected_results),
        ),
        lambda: log_summary(
            "Mean F1 by approach and model type", comparison.f1_table(results)
        ),
        lambda: log_summary(
            "Best set-ups and their gain in F1", comparison.f1_gains(results)
        ),
    )

    # Left join so approaches with no trainable segments still appear, with null metrics.
    pairs = product(APPROACHES, MODEL_TYPES)
    pairs_df = create_small_dataframe(
        outputs.spark, pairs, "approach string, model_type string"
    )
    comparison_df = pairs_df.join(
        comparison.compare_approaches(results), pairs_df.columns, "left"
    )
    return comparison_df.orderBy(F.asc_nulls_last("f1_rank")).drop("f1_rank")
