"""Jobs that cluster customer features, and evaluate or update existing segments."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import neighbours, rfmt, segments
from tillsight.operators.clustering import kmeans, meanshift, silhouette
from tillsight.operators.clustering.fuzzy import FuzzyCMeans, fit_multiple
from tillsight.operators.clustering.segmentation import (
    compute_cost_curve,
    resolve_n_clusters,
)
from tillsight.operators.clustering.spectral import spectral_labels
from tillsight.operators.points import PointSet
from tillsight.operators.scaling import Scaler
from tillsight.plans.inputs import (
    Z_SCORE_COLUMNS,
    Purchases,
    read_scaled_customers,
    read_segment_assignments,
    read_profile_centres,
)
from tillsight.reporting import log, log_summary
from tillsight.runtime import checkpoint_dataframe, create_small_dataframe
from tillsight.settings import DEFAULTS, Settings

# Search range of the approximate neighbour search, as a fraction of the exact search's range.
APPROXIMATE_REACH = 0.5

SWEPT_FUZZIFIERS = (1.5, 2.0, 3.0)

_CENTRE_SCHEMA = ", ".join(
    ["centre_id bigint", *(f"{name} double" for name in Z_SCORE_COLUMNS)]
)


def _load_points(spark: SparkSession, data_dir: str) -> PointSet:
    return PointSet(read_scaled_customers(spark, data_dir), Z_SCORE_COLUMNS)


def _load_assigned_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.members(
        read_scaled_customers(spark, data_dir),
        read_segment_assignments(spark, data_dir),
    )


def _silhouettes(labelled_df: DataFrame) -> DataFrame:
    members_df = labelled_df.withColumns(
        {"scheme": F.lit("fitted"), "segment_id": F.col("cluster")}
    )
    return silhouette.estimated_silhouettes(members_df, Z_SCORE_COLUMNS).selectExpr(
        "int(segment_id) AS cluster",
        "n_customers",
        "segment_silhouette AS cluster_silhouette",
        "scheme_silhouette AS mean_silhouette",
    )


def kmeans_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Segment customers with k-means, keeping the best of ten initialisations.

    Returns each customer's ``cluster``, numbered by descending size, and their ``distance`` to its
    centroid in z-score space. Logs the estimated silhouette scores.
    """
    with _load_points(spark, data_dir) as points:
        k, _ = resolve_n_clusters(points, settings)
        model = kmeans.fit_kmeans(points, k, settings.seed)
    labelled_df = checkpoint_dataframe(model.label(points.frame, Z_SCORE_COLUMNS))
    log_summary("Estimated silhouettes of k-means", _silhouettes(labelled_df))
    return labelled_df.select("customer_id", "cluster", "distance")


def elbow_select_k(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the k-means cost for 2 to 10 clusters and select k with the elbow method.

    One row per k. ``gap`` is the cost curve's distance below its chord. ``is_chosen`` marks the
    largest gap, falling back to ``n_clusters`` if the curve has no clear elbow.
    """
    with _load_points(spark, data_dir) as points:
        cost_curve = compute_cost_curve(points, settings)
    return cost_curve.to_frame(spark).filter(F.lit(points.count > 0))


def elbow_silhouettes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cluster sizes and estimated silhouette scores for the k chosen by the elbow method.

    One row per k-means cluster. A cluster that scores far below the mean is probably part of
    another cluster.
    """
    with _load_points(spark, data_dir) as points:
        k = compute_cost_curve(points, settings).chosen
        labelled_df = kmeans.fit_kmeans(points, k, settings.seed).label(
            points.frame, Z_SCORE_COLUMNS
        )
    return _silhouettes(labelled_df).select(F.lit(k).alias("k"), "*")


def fuzzy_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Segment customers into overlapping clusters with fuzzy c-means.

    ``membership`` holds one weight per cluster, and ``cluster`` is the one with the highest weight.
    The fuzzy partition coefficient ``fpc`` ranges from 1/k (complete overlap) to 1 (no overlap).
    """
    with _load_points(spark, data_dir) as points:
        k, _ = resolve_n_clusters(points, settings)
        model = FuzzyCMeans.of(settings).fit(points, k, settings.seed)
    labelled_df = checkpoint_dataframe(model.label(points.frame, Z_SCORE_COLUMNS))
    log_summary("Estimated silhouettes of fuzzy c-means", _silhouettes(labelled_df))
    fpc = F.lit(model.partition_coefficient).alias("fpc")
    return labelled_df.select("customer_id", "cluster", "membership", fpc)


def fuzzy_settings_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    fuzzifiers: Sequence[float] = SWEPT_FUZZIFIERS,
) -> DataFrame:
    """Run a fuzzy c-means hyperparameter sweep over fuzzifiers and cluster counts.

    One row per ``fuzzifier``, ``k`` and ``cluster``, with its centre in z-score space and its size
    under hard assignment. Each model's ``objective`` and partition coefficient ``fpc`` repeat on
    its rows. k ranges from ``min_k`` to ``max_k``, capped at the number of distinct points.
    """
    estimators = [
        FuzzyCMeans.of(replace(settings, fuzzifier=m))
        for m in dict.fromkeys(fuzzifiers)
    ]
    with _load_points(spark, data_dir) as points:
        max_k = (
            points.frame.select(*Z_SCORE_COLUMNS)
            .distinct()
            .limit(settings.max_k)
            .count()
        )
        param_grid = [
            (estimator, k)
            for estimator in estimators
            for k in range(settings.min_k, max_k + 1)
        ]
        models = fit_multiple(points, param_grid, settings.seed)
    rows = [
        (
            model.fuzzifier,
            k,
            cluster,
            centre,
            int(size),
            model.objective,
            model.partition_coefficient,
        )
        for (_, k), model in zip(param_grid, models)
        for cluster, (centre, size) in enumerate(
            zip(model.centres.tolist(), model.sizes)
        )
    ]
    schema = (
        "fuzzifier double, k int, cluster int, centre_z array<double>, n_customers bigint, "
        "objective double, fpc double"
    )
    return create_small_dataframe(spark, rows, schema)


def knn_graph(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the symmetric k-nearest-neighbour graph used for spectral clustering.

    Links each customer to their nine nearest neighbours in z-score space, breaking ties by lowest
    id. Every edge appears in both directions, with ``weight`` 1 for mutual neighbours, else 0.5.
    """
    customers_df = read_scaled_customers(spark, data_dir)
    knn_df = neighbours.nearest_neighbours(
        customers_df, Z_SCORE_COLUMNS, settings.graph_neighbours - 1
    )
    return neighbours.neighbour_graph(knn_df)


def approx_neighbours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each customer's approximate nearest neighbours using a reduced search range.

    Returns nine rows per customer, nearest first, with exact distances. Recall against the exact
    search is about 99%.
    """
    customers_df = read_scaled_customers(spark, data_dir)
    k = settings.graph_neighbours - 1
    knn_df = neighbours.nearest_neighbours(
        customers_df, Z_SCORE_COLUMNS, k, reach=APPROXIMATE_REACH
    )
    return neighbours.neighbour_list(knn_df)


def spectral_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Segment customers by spectral clustering of their nearest-neighbour graph.

    Returns each customer's ``cluster``. Unlike k-means, this is based on graph connectivity, so
    clusters can have any shape and very different sizes.
    """
    with _load_points(spark, data_dir) as points:
        k, _ = resolve_n_clusters(points, settings)
    labels_df = spectral_labels(points, k, settings.graph_neighbours, settings.seed)
    labelled_df = checkpoint_dataframe(points.frame.join(labels_df, "customer_id"))
    log_summary(
        "Estimated silhouettes of spectral clustering", _silhouettes(labelled_df)
    )
    return labelled_df.select("customer_id", "cluster")


def meanshift_bandwidth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the mean-shift bandwidth from a random sample of 500 customers.

    Returns one row with the bandwidth (the typical radius containing 20% of the customers) and the
    point, sample and neighbour counts used to estimate it.
    """
    points = _load_points(spark, data_dir)
    estimate = meanshift.estimate_bandwidth(
        points, settings.bandwidth_quantile, settings.seed
    )
    rows = [(points.count, estimate.n_sample, estimate.n_neighbours, estimate.value)]
    schema = "n_points bigint, n_sample int, n_neighbours int, bandwidth double"
    return create_small_dataframe(spark, rows if points.count else [], schema)


def meanshift_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Segment customers with mean shift, which infers the number of clusters.

    Returns each customer's nearest density mode, as ``cluster`` and as coordinates ``mode_z``,
    along with the ``bandwidth``. Modes are numbered by descending density.
    """
    with _load_points(spark, data_dir) as points:
        estimate = meanshift.estimate_bandwidth(
            points, settings.bandwidth_quantile, settings.seed
        )
        model = meanshift.fit_meanshift(points, estimate.value)
    log.info(
        "Mean shift found %d clusters with bandwidth %.4f",
        len(model.modes),
        model.bandwidth,
    )
    labelled_df = checkpoint_dataframe(model.label(points.frame, Z_SCORE_COLUMNS))
    log_summary("Estimated silhouettes of mean shift", _silhouettes(labelled_df))
    bandwidth = F.lit(model.bandwidth).alias("bandwidth")
    return model.with_mode(labelled_df).select(
        "customer_id", "cluster", "mode_z", bandwidth
    )


def silhouette_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's exact silhouette score in each segmentation scheme.

    ``a`` is the mean intra-segment distance and ``b`` the mean distance to the nearest other
    segment. A negative ``silhouette`` means the customer would fit another segment better. The cost
    is quadratic in the number of customers.
    """
    return silhouette.exact_silhouettes(
        _load_assigned_points(spark, data_dir), Z_SCORE_COLUMNS
    )


def silhouette_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segmentation schemes by their exact mean silhouette score.

    One row per scheme with at least two segments; the top-ranked scheme has the best-separated
    segments. Use ``approx_silhouette`` for large datasets.
    """
    silhouettes_df = silhouette_per_customer(spark, data_dir)
    return silhouette.rank_schemes(silhouette.segment_means(silhouettes_df))


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean silhouette per scheme and segment, in time linear in the customer count.

    One row per segment, with its exact size. All customers are included, and the error has a proven
    bound of 0.03 for segment means and 0.009 for scheme means.
    """
    members_df = checkpoint_dataframe(_load_assigned_points(spark, data_dir))
    return silhouette.estimated_silhouettes(members_df, Z_SCORE_COLUMNS).drop(
        "segment_error", "scheme_error"
    )


def nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the nearest stored centre, without fitting a clustering model.

    Returns the ``centre_id`` and the ``distance`` in z-score space, breaking ties by lowest id.
    Unlike fitted clusters, stored centres are stable across runs.
    """
    return (
        read_profile_centres(spark, data_dir)
        .assign(read_scaled_customers(spark, data_dir))
        .drop(*Z_SCORE_COLUMNS)
    )


def fuzzy_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's fuzzy membership in every stored centre.

    One row per customer and centre. Memberships are inversely proportional to squared distance and
    sum to 1, which reveals ambiguous assignments; ``is_top`` marks the highest.
    """
    return read_profile_centres(spark, data_dir).memberships(
        read_scaled_customers(spark, data_dir)
    )


def kmeans_refit_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit k-means on current data, warm-starting from the stored centres and keeping their ids.

    One row per centre, with its new coordinates, customer count and sum of squared distances.
    """
    centres = read_profile_centres(spark, data_dir)
    rows = []
    if centres.ids:
        with _load_points(spark, data_dir) as points:
            model = kmeans.refit_kmeans(points, centres.coordinates)
        rows = zip(centres.ids, *model.centres.T, model.sizes.astype(int), model.costs)
    return create_small_dataframe(
        spark, rows, f"{_CENTRE_SCHEMA}, n_customers bigint, inertia double"
    )


def fuzzy_refit_centres(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refit fuzzy c-means from the stored centres and compute the partition coefficient.

    One row per centre, with its new coordinates and its customer count under hard assignment.
    """
    centres = read_profile_centres(spark, data_dir)
    rows = []
    with _load_points(spark, data_dir) as points:
        if centres.ids and points.count:
            model = FuzzyCMeans.of(settings).refit(points, centres.coordinates)
            centre_rows = zip(centres.ids, *model.centres.T, model.sizes.astype(int))
            rows = [(*centre, model.partition_coefficient) for centre in centre_rows]
    return create_small_dataframe(
        spark, rows, f"{_CENTRE_SCHEMA}, n_customers bigint, fpc double"
    )


def segment_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count customer transitions between the stored centres during the forecast window.

    One row per observed pair of centres; new customers have source centre -1. Both snapshots use
    the scaler fitted on current data, so transitions reflect changes in customers, not in scaling.
    """
    purchases = Purchases.read(spark, data_dir, settings.forecast_days)
    current_df = purchases.features
    previous_df = purchases.examples
    scaler = Scaler.fit(current_df, rfmt.FEATURES)
    previous_df = scaler.transform(
        previous_df.withColumnRenamed("monetary_past", "monetary")
    )
    return read_profile_centres(spark, data_dir).migration(
        previous_df, scaler.transform(current_df)
    )
