"""End-to-end jobs that build, compare and profile customer clusters from invoice lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.clustering.segmentation import METHOD_NAMES, Segmentation
from tillsight.plans.study import MODELLED_METHODS, PROFILE_METRICS, Study
from tillsight.reporting import log_summary
from tillsight.runtime import run_concurrently
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.outputs import Outputs

# Business names for clusters, in descending order of return rate.
SEGMENT_NAMES = (
    "VIPs",
    "Potential Loyalists",
    "Occasional Buyers",
    "At-Risk",
    "Churned",
)


def _load_segmentation(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Segmentation:
    return Study.read(spark, data_dir, METHOD_NAMES, settings).segmentation


def clustered_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Segment customers with four clustering methods and save their features and cluster labels.

    Returns one row per customer, with the capped features and a ``<method>_cluster`` column for
    k-means, fuzzy c-means, spectral clustering and mean shift. All four use the same z-scores.
    """
    segmentation = _load_segmentation(spark, data_dir, settings)
    saved_df, _ = run_concurrently(
        spark,
        lambda: Outputs(spark, output_dir).export(
            "clustered_customers", segmentation.table()
        ),
        lambda: log_summary(
            "Estimated silhouette per method", segmentation.silhouettes()
        ),
    )
    return saved_df


def cluster_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the four clustering methods by mean silhouette score and save the results.

    Returns one row per method that found at least two clusters, ranked by descending score. The
    score is estimated from all customers, with a guaranteed error bound of 0.01.
    """
    silhouettes = _load_segmentation(spark, data_dir, settings).silhouettes()
    return Outputs(spark, output_dir).export("cluster_metrics", silhouettes)


def cluster_sizes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count customers per cluster for all four methods to show how balanced the clusters are.

    A high silhouette score is misleading if one cluster contains nearly all customers.
    """
    return _load_segmentation(spark, data_dir, settings).sizes()


def cluster_scatter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project customers onto the first two principal components, with their four cluster labels.

    Colouring a scatter plot by each label shows where the methods disagree.
    """
    return _load_segmentation(spark, data_dir, settings).scatter()


def cluster_profile_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the fitted clusters: feature means, size, return rate and revenue share.

    Returns one row per cluster of ``settings.method`` (k-means by default), to help marketing teams
    name and target clusters. The return rate is a percentage of ``n_observed``, the number of
    members with a purchase before the forecast window.
    """
    return Study.read(spark, data_dir, [settings.method], settings).profiles(
        settings.method
    )


def named_cluster_profiles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    methods: Sequence[str] = tuple(METHOD_NAMES),
    names: Sequence[str] = SEGMENT_NAMES,
    order_by: str = "return_rate",
    ascending: bool = False,
) -> DataFrame:
    """Profile each method's clusters, then rank and name them (by return rate by default).

    Returns one row per ``algorithm`` and cluster, with the metrics of ``cluster_profile_report``.
    Within an algorithm, ``order_no`` ranks clusters by the ``order_by`` metric, with nulls last and
    ties broken by ascending cluster ID. Both ``names`` and cumulative revenue follow that order.
    """
    if not methods or not set(methods) <= set(METHOD_NAMES):
        raise ValueError(f"methods must be some of {', '.join(METHOD_NAMES)}")
    if order_by not in PROFILE_METRICS:
        raise ValueError(f"order_by must be one of {', '.join(PROFILE_METRICS)}")
    sort_key = F.round(order_by, 9)
    sort_order = sort_key.asc_nulls_last() if ascending else sort_key.desc_nulls_last()
    study = Study.read(spark, data_dir, dict.fromkeys(methods), settings)
    return study.ranked_profiles(names, sort_order)


def train_data_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the training table: historical features, the repurchase label and three cluster labels.

    Rows match ``repurchase_targets``, and cluster labels match ``clustered_customers``.
    """
    study = Study.read(spark, data_dir, MODELLED_METHODS, settings)
    saved_df = Outputs(spark, output_dir).export("train_data", study.train_data())
    log_summary(
        "Customers per label", study.purchases.examples.groupBy("will_return").count()
    )
    return saved_df
