"""The cluster-then-predict study: customer segmentation, experiments and result tables."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.numeric import stable_sum
from tillsight.functions.ranking import rank_descending
from tillsight.operators import comparison, metrics, profiles
from tillsight.operators.clustering.segmentation import (
    METHOD_NAMES,
    Segmentation,
    stack_labels,
)
from tillsight.operators.lookups import shuffle_join
from tillsight.operators.models.experiments import Experiment
from tillsight.operators.rfmt import FEATURES
from tillsight.operators.segments import SEGMENT_KEY
from tillsight.plans.inputs import Purchases
from tillsight.reporting import log_summary
from tillsight.runtime import checkpoint_dataframe, run_concurrently
from tillsight.settings import Settings
from tillsight.sources.outputs import Outputs

OBSERVATION_MODEL_FEATURES = ("recency", "frequency", "monetary_past")

# Clustering methods used for per-segment models, mapped to their display names in the result
# tables. Mean shift is excluded because it tends to assign nearly all customers to one cluster.
MODELLED_METHODS = {
    "kmeans": "K-Means",
    "fuzzy": "Fuzzy C-Means",
    "spectral": "Spectral Clustering",
}

# Metrics in a cluster profile. Any of them can be used as the sort key.
PROFILE_METRICS = (*FEATURES, "n", "pct_total", "n_observed", "return_rate", "revenue")


class Study:
    """Customers clustered by purchase history, with repurchase labels from the forecast window."""

    def __init__(
        self, purchases: Purchases, methods: Iterable[str], settings: Settings
    ) -> None:
        self.purchases = purchases
        self.settings = settings
        customers = (
            select_observation_features(purchases.examples)
            if settings.leak_free
            else purchases.features
        )
        self.segmentation = Segmentation.fit(
            customers, FEATURES, list(methods), settings
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        methods: Iterable[str],
        settings: Settings,
    ) -> Self:
        """Build a study from the invoice lines table."""
        return cls(
            Purchases.read(spark, data_dir, settings.forecast_days), methods, settings
        )

    def train_data(self) -> DataFrame:
        """Return the labelled examples with cluster labels from the modelled methods."""
        return with_cluster_labels(self.purchases.examples, self.segmentation.customers)

    def segment_examples(
        self, method_names: Mapping[str, str] = MODELLED_METHODS
    ) -> DataFrame:
        """Return one row per labelled example and method, with ``scheme`` and ``segment_id``."""
        labelled = with_cluster_labels(
            self.purchases.examples, self.segmentation.customers, method_names
        )
        return stack_labels(labelled, method_names)

    def global_examples(self) -> DataFrame:
        """Return the labelled examples as a single segment under the "global" scheme."""
        segment_columns = {"scheme": F.lit(comparison.GLOBAL), "segment_id": F.lit(0)}
        return self.purchases.examples.withColumns(segment_columns)

    def segment_experiment(self, balanced: bool) -> Experiment:
        """Prepare a train/test split, with optional rebalancing, for each fitted cluster."""
        examples = self.segment_examples(METHOD_NAMES | MODELLED_METHODS)
        return Experiment.prepare(
            examples, OBSERVATION_MODEL_FEATURES, SEGMENT_KEY, balanced, self.settings
        )

    def profiles(
        self, method: str, cluster_names: DataFrame | None = None
    ) -> DataFrame:
        """Return the feature means, size, return rate and revenue share of a method's clusters.

        ``cluster_names`` optionally maps each ``cluster`` to a ``name`` and a ``display_order``.
        If provided, the cumulative revenue share follows that order.
        """
        cluster_stats = self._cluster_figures([method])
        sort_columns, display_columns = [], []
        if cluster_names is not None:
            cluster_names = cluster_names.selectExpr(
                "cluster AS segment_id", "name", "display_order"
            )
            cluster_stats = cluster_stats.join(cluster_names, "segment_id", "left")
            sort_columns = [F.asc_nulls_last("display_order")]
            display_columns = ["name", "order_no"]
        return profiles.with_revenue_shares(cluster_stats, *sort_columns).selectExpr(
            "segment_id AS cluster",
            *display_columns,
            *PROFILE_METRICS,
            "revenue_pct",
            "cumulative_pct",
        )

    def ranked_profiles(
        self, segment_names: Sequence[str], sort_order: Column
    ) -> DataFrame:
        """Return cluster profiles for every fitted method, assigning names in ``sort_order``.

        If there are more clusters than names, the remaining clusters fall back to their ID.
        """
        ranked = profiles.with_revenue_shares(
            self._cluster_figures(METHOD_NAMES), sort_order
        )
        segment_name = F.try_element_at(
            F.lit(list(segment_names)).cast("array<string>"), "order_no"
        )
        return ranked.select(
            F.col("scheme").alias("algorithm"),
            F.col("segment_id").alias("cluster"),
            "order_no",
            F.coalesce(segment_name, F.col("segment_id").cast("string")).alias(
                "segment_name"
            ),
            *PROFILE_METRICS,
            "revenue_pct",
            "cumulative_pct",
        )

    def _cluster_figures(self, methods: Iterable[str]) -> DataFrame:
        features = self.purchases.features
        examples = self.purchases.examples
        customers = self.segmentation.customers
        join_key = "customer_id"
        n_customers = customers.count()
        enriched = shuffle_join(
            customers,
            features.selectExpr(join_key, "monetary spend"),
            join_key,
            n_customers,
        )
        enriched = shuffle_join(
            enriched,
            examples.select(join_key, "will_return"),
            join_key,
            n_customers,
            "left",
        )
        members = stack_labels(
            enriched, {method: METHOD_NAMES[method] for method in methods}
        )
        n_observed = F.count("will_return").alias("n_observed")
        revenue = stable_sum(F.col("spend")).alias("revenue")
        return profiles.centroids(members, FEATURES, n_customers, n_observed, revenue)


def select_observation_features(examples: DataFrame) -> DataFrame:
    """Select the observation-period features for clustering without target leakage."""
    return examples.withColumnRenamed("monetary_past", "monetary").drop("will_return")


def expand_balancing_variants(examples: DataFrame) -> DataFrame:
    """Explode each example into two rows, with ``balanced`` set to false and true."""
    return examples.withColumn("balanced", F.explode(F.lit([False, True])))


def with_cluster_labels(
    examples: DataFrame,
    clustered: DataFrame,
    methods: Iterable[str] = tuple(MODELLED_METHODS),
) -> DataFrame:
    """Join each method's cluster labels to the examples, skipping any absent from ``clustered``."""
    label_columns = [f"{method}_cluster" for method in methods]
    available_columns = [name for name in label_columns if name in clustered.columns]
    cluster_labels = clustered.select("customer_id", *available_columns)
    return shuffle_join(examples, cluster_labels, "customer_id", clustered.count())


def save_global_results(
    outputs: Outputs, results: DataFrame, balanced: bool
) -> DataFrame:
    """Save the results of the models trained on all customers, ranked by F1."""
    trained = results.filter("n_test IS NOT NULL").drop(
        *SEGMENT_KEY, "balanced", "n", "n_returned"
    )
    output_df = trained.withColumn(
        "f1_rank", rank_descending("f1_score", ["model_type"])
    )
    if balanced:
        return outputs.export("results_global_baseline_smote", output_df)
    return outputs.export("results_global_baseline", output_df.drop("n_fit"))


def save_segment_results(
    outputs: Outputs, results: DataFrame, balanced: bool
) -> DataFrame:
    """Save the per-cluster model results and log their mean metrics."""
    results = checkpoint_dataframe(results.withColumn("balanced", F.lit(balanced)))
    by_model = comparison.segment_averages(results, ["model_type"])
    by_scheme_and_model = comparison.segment_averages(results, ["scheme", "model_type"])
    run_concurrently(
        outputs.spark,
        lambda: log_summary("Mean metrics per model type", by_model),
        lambda: log_summary(
            "Mean metrics per clustering and model type", by_scheme_and_model
        ),
    )
    sorted_results = results.orderBy(
        *SEGMENT_KEY, F.desc_nulls_last("f1_score"), "model_type"
    )
    output_df = sorted_results.withColumnRenamed("scheme", "clustering").drop(
        "balanced", "n_train"
    )
    if balanced:
        return outputs.export("results_cluster_based_smote", output_df)
    return outputs.export("results_cluster_based", output_df.drop("n_fit"))


def compute_pooled_confusion_matrix(counts: DataFrame) -> DataFrame:
    """Sum per-segment confusion counts into one matrix and log the per-class metrics."""
    pooled_counts = checkpoint_dataframe(metrics.sum_confusion_counts(counts))
    log_summary(
        "Metrics per class, pooled over the clusters",
        metrics.class_report(pooled_counts),
    )
    return metrics.confusion_cells(pooled_counts)
