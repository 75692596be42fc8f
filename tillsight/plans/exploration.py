"""Jobs that preprocess customer features and compute statistics for exploratory charts."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import statistics
from tillsight.operators.outliers import box_plots
from tillsight.operators.rfmt import FEATURES
from tillsight.operators.scaling import Scaler, principal_components
from tillsight.plans.inputs import (
    Z_SCORE_COLUMNS,
    read_capped_customers,
    read_complete_customers,
    read_scaled_customers,
)
from tillsight.sources.outputs import Outputs

HISTOGRAM_BINS = (40, 50)


def rfmt_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the four RFMT features at their outlier bounds.

    One row per customer whose features are all finite. Without capping, a few wholesale accounts
    would form their own clusters.
    """
    return read_capped_customers(spark, data_dir).select("customer_id", *FEATURES)


def rfmt_scaled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the capped features, and save the fitted scaler for reuse.

    Returns a z-score per customer and feature, using the population standard deviation, so that
    features with different units contribute equally to distances.
    """
    customers_df = read_complete_customers(spark, data_dir)
    scaler = Scaler.fit(customers_df, FEATURES)
    Outputs(spark, output_dir).save("scaler", scaler.to_frame(spark))
    return scaler.transform(customers_df).select("customer_id", *scaler.columns)


def rfmt_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics of the features before and after capping.

    One row per feature and stage ("raw" or "capped"), with count, mean, sample standard deviation,
    min, max and six exact percentiles.
    """
    return statistics.describe(read_complete_customers(spark, data_dir), FEATURES)


def rfmt_skew_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and excess kurtosis of the capped features.

    One row per feature, with both population and bias-corrected sample statistics. They are null if
    the feature is constant or there are too few customers.
    """
    return statistics.skew_and_kurtosis(
        read_capped_customers(spark, data_dir), FEATURES
    )


def rfmt_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the capped features, as counts and densities.

    One row per feature and bin, for both 40 and 50 equal-width bins over the feature's range. Bins
    include their lower edge; the last bin also includes its upper edge.
    """
    return statistics.histograms(
        read_capped_customers(spark, data_dir), FEATURES, HISTOGRAM_BINS
    )


def rfmt_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate (KDE) for each capped feature.

    Returns 1,000 grid points per feature, extending half its range beyond the min and max. Constant
    features are omitted.
    """
    return statistics.densities(read_capped_customers(spark, data_dir), FEATURES)


def rfmt_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the features before and after capping.

    One row per feature and stage, with quartiles, whiskers and low and high outlier counts.
    """
    stats_df = box_plots(read_complete_customers(spark, data_dir), FEATURES)
    return stats_df.withColumnRenamed("column_name", "feature").drop(
        "lower_bound", "upper_bound"
    )


def rfmt_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the capped features.

    One row per ordered pair. Highly correlated features are double-counted in clustering.
    """
    return statistics.correlations(read_capped_customers(spark, data_dir), FEATURES)


def rfmt_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the scaled features onto their first two principal components.

    Returns each customer's 2D coordinates, ``pc1`` and ``pc2``, and the explained variance ratio of
    each component.
    """
    return principal_components(
        read_scaled_customers(spark, data_dir), Z_SCORE_COLUMNS
    ).drop(*Z_SCORE_COLUMNS)
