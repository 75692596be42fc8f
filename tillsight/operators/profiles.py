"""Segment profiles: behaviour, size, return rate and revenue.

*Members* are customer rows with a ``scheme`` and ``segment_id``. They are aggregated first, so
every window here runs over one row per segment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numeric import percentage, stable_mean
from tillsight.functions.ranking import rank_descending
from tillsight.operators.segments import SEGMENT_KEY, UNASSIGNED

UNASSIGNED_NAME = "No Cluster"

# Minimum return rates, in percent, for the "medium" and "high" bands.
MEDIUM_RATE = 20
HIGH_RATE = 50


def _return_rate() -> Column:
    """Compute the percentage of labelled members who return."""
    n_labelled = F.expr("count_if(will_return IN (0, 1))")
    return percentage(F.expr("count_if(will_return = 1)"), n_labelled).alias(
        "return_rate"
    )


def _scheme_total(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy("scheme"))


def _with_segment_names(segments_df: DataFrame, names_df: DataFrame) -> DataFrame:
    joined_df = segments_df.join(
        names_df.select(*SEGMENT_KEY, "segment_name"), list(SEGMENT_KEY), "left"
    )
    return joined_df.withColumn(
        "segment_name", F.expr("coalesce(segment_name, string(segment_id))")
    )


def sizes(members: DataFrame) -> DataFrame:
    """Return each segment's customer count and its percentage of the scheme total."""
    counts_df = members.groupBy(*SEGMENT_KEY).agg(F.count("*").alias("n_customers"))
    return counts_df.withColumn(
        "pct", percentage(F.col("n_customers"), _scheme_total("n_customers"))
    )


def centroids(
    members: DataFrame, features: Sequence[str], n_customers: int, *extra_aggs: Column
) -> DataFrame:
    """Compute per-segment means, size, share of all customers, return rate and ``extra_aggs``."""
    return members.groupBy(*SEGMENT_KEY).agg(
        *(stable_mean(F.col(name)).alias(name) for name in features),
        F.count("*").alias("n"),
        percentage(F.count("*"), F.lit(n_customers)).alias("pct_total"),
        _return_rate(),
        *extra_aggs,
    )


def heatmap(members: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each segment's feature means, both raw and min-max scaled within its scheme."""
    means_df = members.groupBy(*SEGMENT_KEY).agg(
        *(F.avg(name).alias(name) for name in features)
    )
    unpivoted_df = means_df.unpivot(
        list(SEGMENT_KEY), list(features), "feature", "mean_value"
    )
    window = Window.partitionBy("scheme", "feature")
    low = F.min("mean_value").over(window)
    high = F.max("mean_value").over(window)
    normalised = F.when(high - low >= 1e-9, (F.col("mean_value") - low) / (high - low))
    return unpivoted_df.withColumn("normalised", normalised)


def return_rates(members: DataFrame, names_df: DataFrame) -> DataFrame:
    """Compute each segment's return rate and band, along with the scheme's overall rate.

    All members must be labelled.
    """
    counts_df = members.groupBy(*SEGMENT_KEY).agg(
        F.count("*").alias("n"),
        F.sum("will_return").alias("n_returned"),
        _return_rate(),
    )
    rate = F.col("return_rate")
    band = (
        F.when(rate < MEDIUM_RATE, "low")
        .when(rate < HIGH_RATE, "medium")
        .otherwise("high")
    )
    name = F.when(F.col("segment_id") == UNASSIGNED, UNASSIGNED_NAME)
    return _with_segment_names(counts_df, names_df).select(
        *SEGMENT_KEY,
        name.otherwise(F.col("segment_name")).alias("segment_name"),
        "n",
        "n_returned",
        "return_rate",
        band.alias("band"),
        percentage(_scheme_total("n_returned"), _scheme_total("n")).alias(
            "overall_rate"
        ),
    )


def rank_by_return_rate(members: DataFrame, names_df: DataFrame) -> DataFrame:
    """Rank segments by return rate within each scheme, including their captions and sizes."""
    counts_df = members.groupBy(*SEGMENT_KEY).agg(
        F.count("*").alias("n"), _return_rate()
    )
    return _with_segment_names(counts_df, names_df).select(
        *SEGMENT_KEY,
        F.expr("concat('C', segment_id, ': ', segment_name) AS caption"),
        "n",
        percentage(F.col("n"), _scheme_total("n")).alias("pct"),
        "return_rate",
        rank_descending("return_rate", ["segment_id"], ["scheme"]).alias("rate_rank"),
    )


def with_revenue_shares(segments_df: DataFrame, *order_by: Column) -> DataFrame:
    """Add each segment's share of scheme ``revenue``, row number by ``order_by`` and cumulative
    share. Shares are rounded before summing so that the displayed values add up.
    """
    share = F.round(percentage(F.col("revenue"), _scheme_total("revenue")), 1)
    window = Window.partitionBy("scheme").orderBy(*order_by, "segment_id")
    return segments_df.withColumn("revenue_pct", share).withColumns(
        {
            "order_no": F.row_number().over(window),
            "cumulative_pct": F.round(F.sum("revenue_pct").over(window), 1),
        }
    )


def revenue(members: DataFrame, names_df: DataFrame) -> DataFrame:
    """Return each segment's customer count, total ``monetary`` and shares by ``display_order``."""
    totals_df = members.groupBy(*SEGMENT_KEY).agg(
        F.count("*").alias("n_customers"), F.sum("monetary").alias("revenue")
    )
    joined_df = totals_df.join(
        names_df.select(*SEGMENT_KEY, "display_order"), list(SEGMENT_KEY), "left"
    )
    return with_revenue_shares(joined_df, F.asc_nulls_last("display_order")).drop(
        "display_order"
    )
