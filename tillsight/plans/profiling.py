"""Jobs that profile predefined customer segments for business reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import profiles, segments
from tillsight.operators.rfmt import AMOUNTS, FEATURES
from tillsight.plans.inputs import (
    Purchases,
    read_capped_customers,
    read_complete_customers,
    read_segment_assignments,
)
from tillsight.sources.tables import read_table


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's customer count and percentage of the scheme total.

    Unassigned customers are excluded from both the counts and the totals.
    """
    return profiles.sizes(
        segments.get_distinct_assignments(read_segment_assignments(spark, data_dir))
    )


def centroid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each segment by its mean capped features, size and return rate.

    ``pct_total`` is a percentage of all customers, including unassigned ones. ``return_rate`` is a
    percentage of the segment's labelled customers.
    """
    customers = read_capped_customers(spark, data_dir)
    members = segments.members(customers, read_segment_assignments(spark, data_dir))
    return profiles.centroids(members, FEATURES, customers.count())


def centroid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's feature means, min-max scaled to [0, 1] within its scheme.

    Returns one row per segment and feature. Scaling lets features with different units share one
    colour bar. The scaled value is null when all segments in a scheme have the same mean.
    """
    customers = read_capped_customers(spark, data_dir)
    members = segments.members(customers, read_segment_assignments(spark, data_dir))
    return profiles.heatmap(members, FEATURES)


def return_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's return rate, treating unassigned customers as a separate group.

    The rate is a percentage, bucketed as "low" below 20, "medium" below 50 and "high" otherwise.
    The overall rate across all customers is included for comparison.
    """
    labelled_df = read_table(spark, data_dir, "customer_features").filter(
        "will_return IN (0, 1)"
    )
    members = segments.in_every_scheme(
        labelled_df, read_segment_assignments(spark, data_dir)
    )
    return profiles.return_rates(members, read_table(spark, data_dir, "segment_names"))


def size_vs_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each scheme's segments by descending return rate, with their names and sizes.

    Large segments with low return rates are the most promising campaign targets.
    """
    customers = read_complete_customers(spark, data_dir)
    members = segments.members(customers, read_segment_assignments(spark, data_dir))
    return profiles.rank_by_return_rate(
        members, read_table(spark, data_dir, "segment_names")
    )


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's revenue, share of the scheme total and cumulative share.

    Revenue is computed from the clean, capped lines. Segments follow the display order in
    ``segment_names``, with nulls last.
    """
    lines = Purchases.read(spark, data_dir, columns=["customer_id", *AMOUNTS]).capped
    customer_spend = lines.groupBy("customer_id").agg(
        F.sum("total_price").alias("monetary")
    )
    members = segments.members(
        customer_spend, read_segment_assignments(spark, data_dir)
    )
    return profiles.revenue(members, read_table(spark, data_dir, "segment_names"))
