"""Jobs that turn invoice lines into customer features and repurchase labels."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import rfmt
from tillsight.operators.cleaning import clean_lines, valid_lines
from tillsight.operators.incremental import CustomerStore
from tillsight.plans.inputs import Purchases
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.outputs import Outputs
from tillsight.sources.tables import read_table_for_shuffle, read_table

COMPARED_WINDOWS = (30, 60, 90, 180)


def rfmt_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each customer's recency, frequency, monetary value and purchase interval.

    These four clustering features are computed from the cleaned and capped invoice lines. Recency
    is measured as of one day after the latest line, so it is at least 1.
    """
    features_df = Purchases.read(spark, data_dir).features
    return Outputs(spark, output_dir).export("rfmt_features", features_df)


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save invoice lines partitioned by period (observation or forecast) and summarise each period.

    The forecast window covers the last ``forecast_days`` up to the latest clean line, start
    inclusive. Returns one row per period with the cutoff, the line, invoice and customer counts,
    and the first and last timestamps.
    """
    raw_df = read_table_for_shuffle(spark, data_dir, "invoice_lines")
    cutoff = rfmt.forecast_cutoff(valid_lines(raw_df), settings.forecast_days)
    lines_df = rfmt.with_period(clean_lines(raw_df), cutoff)
    saved_df = Outputs(spark, output_dir).save(
        "lines_by_period", lines_df, partition_by=["period_name"]
    )
    return rfmt.period_summary(saved_df, cutoff)


def repurchase_targets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build features from the observation period and repurchase labels from the forecast window.

    Returns the training examples for the repurchase models: one row per customer with a purchase
    before the cutoff, with ``will_return`` set to 1 if they also purchased in the forecast window.
    """
    return Purchases.read(spark, data_dir, settings.forecast_days).examples


def repurchase_targets_at_cutoff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build labelled examples with recency as of the cutoff, not the latest observed purchase.

    Recency is then independent of other customers' purchases, and may be 0. The output otherwise
    matches ``repurchase_targets``, without the ``t`` column.
    """
    purchases = Purchases.read(spark, data_dir, settings.forecast_days)
    return rfmt.repurchase_examples(purchases.totals, as_of=purchases.cutoff).drop("t")


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of the repurchase label for several forecast window lengths.

    One row per window and class, with its customer count and proportion. Few customers return
    within 30 days, which is why training sets are rebalanced.
    """
    lines_df = valid_lines(read_table(spark, data_dir, "invoice_lines"))
    return rfmt.class_balance(lines_df, COMPARED_WINDOWS)


def upsert_rfmt(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the stored customer features from the invoice feed, reusing the capping bounds.

    Lines that were already ingested are skipped, so replaying a feed is idempotent. Returns every
    customer's features with a ``change_type`` of "inserted", "updated" or "aged" (no new lines in
    the feed).
    """
    output_store = Outputs(spark, output_dir)
    customer_store = CustomerStore(spark, output_store.path("customer_store"))
    customer_store.initialise(read_table_for_shuffle(spark, data_dir, "invoice_lines"))
    customer_store.update(read_table(spark, data_dir, "invoice_feed"))
    return output_store.save("current_features", customer_store.features())
