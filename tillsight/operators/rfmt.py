"""Aggregate purchase lines into customer recency, frequency, monetary value, interval and label.

The data may be heavily skewed towards one customer. Lines are pre-aggregated by customer and
invoice, which distributes that customer's rows across all tasks.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import add_days, timestamp_ntz_literal, elapsed_days
from tillsight.functions.numeric import stable_sum
from tillsight.operators.copies import repartition_for_grouping
from tillsight.runtime import checkpoint_dataframe
from tillsight.settings import FORECAST_DAYS

FEATURES = ("recency", "frequency", "monetary", "t")
PAST_FEATURES = ("recency", "frequency", "monetary_past", "t")
AMOUNTS = ("quantity", "price")


def with_total_price(lines: DataFrame) -> DataFrame:
    """Add ``total_price``, the quantity times the price of each line."""
    return lines.withColumn("total_price", F.col("quantity") * F.col("price"))


def get_max_timestamp(df: DataFrame, column: str = "invoice_ts") -> datetime | None:
    """Return the latest timestamp in a column, or None if the DataFrame is empty."""
    return df.agg(F.max(column)).first()[0]


def forecast_cutoff(lines: DataFrame, forecast_days: int = FORECAST_DAYS) -> Column:
    """Return the forecast window start as a constant, ``forecast_days`` before the latest line."""
    return add_days(timestamp_ntz_literal(get_max_timestamp(lines)), -forecast_days)


def with_period(lines: DataFrame, cutoff: Column) -> DataFrame:
    """Add ``period_name``: "observation" before the cutoff and "forecast" at or after it."""
    period = F.when(F.col("invoice_ts") < cutoff, "observation").otherwise("forecast")
    return lines.withColumn("period_name", period)


def period_summary(lines: DataFrame, cutoff: Column) -> DataFrame:
    """Return the counts and time range of each period assigned by ``with_period``."""
    per_invoice = lines.groupBy("period_name", "customer_id", "invoice").agg(
        F.count("*").alias("n_lines"), *_purchase_time_bounds()
    )
    return per_invoice.groupBy("period_name").agg(
        cutoff.alias("cutoff_ts"),
        F.sum("n_lines").alias("n_lines"),
        F.count_distinct("invoice").alias("n_invoices"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def customer_totals(lines: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """Aggregate each customer's first and last purchase time, distinct invoice count and spend.

    If ``cutoff`` is given, the same scan also computes the pre-cutoff totals. The input is counted
    and probed first, so pass a materialized DataFrame.
    """
    is_observed = F.lit(False) if cutoff is None else F.col("invoice_ts") < cutoff
    keys = ["customer_id", "invoice"]
    repartitioned = repartition_for_grouping(
        lines.select(*keys, "invoice_ts", "total_price"), keys
    )
    invoices = repartitioned.groupBy(keys).agg(
        *_purchase_time_bounds(),
        stable_sum(F.col("total_price")).alias("monetary"),
        F.max(F.when(is_observed, F.col("invoice_ts"))).alias("last_ts_past"),
        stable_sum(F.when(is_observed, F.col("total_price"))).alias("monetary_past"),
    )
    overall_aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count("invoice").alias("frequency"),
        stable_sum(F.col("monetary")).alias("monetary"),
    ]
    past_aggs = [
        F.max("last_ts_past").alias("last_ts_past"),
        F.expr(
            "count(invoice) FILTER (WHERE last_ts_past IS NOT NULL) AS frequency_past"
        ),
        stable_sum(F.col("monetary_past")).alias("monetary_past"),
    ]
    return invoices.groupBy("customer_id").agg(
        *overall_aggs, *([] if cutoff is None else past_aggs)
    )


def with_recency_and_interval(
    totals: DataFrame, as_of: Column | None = None
) -> DataFrame:
    """Add ``recency`` and ``t``, the mean days between purchases (recency for one-time buyers).

    Recency is relative to ``as_of``, which defaults to one day after the latest purchase overall.
    Computing the default takes an extra scan of ``totals``, so pass a materialized DataFrame.
    """
    if as_of is None:
        as_of = add_days(timestamp_ntz_literal(get_max_timestamp(totals, "last_ts")), 1)
    recency = elapsed_days(F.col("last_ts"), as_of)
    n_gaps = F.col("frequency") - 1
    interval = F.when(
        n_gaps > 0, elapsed_days(F.col("first_ts"), F.col("last_ts")) / n_gaps
    )
    return totals.withColumns({"recency": recency, "t": interval.otherwise(recency)})


def customer_features(totals: DataFrame) -> DataFrame:
    """Compute each customer's four RFMT features from materialized ``customer_totals``."""
    return with_recency_and_interval(totals).select("customer_id", *FEATURES)


def repurchase_examples(totals: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Build pre-cutoff features and repurchase labels from materialized ``customer_totals``.

    Customers first seen after the cutoff are excluded. Recency is relative to ``as_of``, which
    defaults to one day after the latest purchase in the observation period.
    """
    past_totals = totals.filter("last_ts_past IS NOT NULL").selectExpr(
        "customer_id",
        "first_ts",
        "last_ts_past AS last_ts",
        "frequency_past AS frequency",
        "monetary_past",
        "int(last_ts > last_ts_past) AS will_return",
    )
    examples = with_recency_and_interval(past_totals, as_of)
    return examples.select("customer_id", *PAST_FEATURES, "will_return")


def get_returning_customers(
    lines: DataFrame, start: Column, forecast_days: int = FORECAST_DAYS
) -> DataFrame:
    """Return each customer's first purchase time in the window after ``start``. Supports streaming."""
    invoice_ts = F.col("invoice_ts")
    return (
        lines.filter(
            (invoice_ts > start) & (invoice_ts <= add_days(start, forecast_days))
        )
        .groupBy("customer_id")
        .agg(F.lit(1).alias("will_return"), F.min(invoice_ts).alias("first_return_ts"))
    )


def class_balance(lines: DataFrame, window_days: Sequence[int]) -> DataFrame:
    """Count returning and non-returning observed customers for each forecast window length.

    Only each customer's first and last purchase are used, so the input needs no deduplication.
    """
    bounds = checkpoint_dataframe(
        lines.groupBy("customer_id").agg(*_purchase_time_bounds()).drop("customer_id")
    )
    max_ts = timestamp_ntz_literal(get_max_timestamp(bounds, "last_ts"))

    def build_window_counts(days: int) -> Column:
        cutoff = add_days(max_ts, -days)
        return F.struct(
            F.lit(days).alias("window_days"),
            F.count_if(F.col("first_ts") < cutoff).alias("observed"),
            F.count_if(F.col("last_ts") < cutoff).alias("lost"),
        )

    return (
        bounds.agg(F.array(*map(build_window_counts, window_days)).alias("windows"))
        .select(F.inline("windows"))
        .selectExpr(
            "*",
            "posexplode(array(lost, observed - lost)) AS (will_return, n_customers)",
        )
        .withColumn("class_share", F.try_divide("n_customers", "observed"))
        .drop("observed", "lost")
    )


def _purchase_time_bounds() -> list[Column]:
    return [F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts")]
