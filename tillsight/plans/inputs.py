"""Preprocessed inputs shared by most jobs."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tillsight.functions.numeric import all_finite
from tillsight.operators import rfmt
from tillsight.operators.cleaning import clean_lines
from tillsight.operators.clustering.centres import Centres
from tillsight.operators.outliers import Limits, cap_columns, fit_limits
from tillsight.operators.scaling import Scaler
from tillsight.operators.splitting import get_valid_examples
from tillsight.runtime import (
    checkpoint_dataframe,
    run_concurrently,
    materialize_for_aggregation,
)
from tillsight.settings import FORECAST_DAYS
from tillsight.sources.tables import read_table_for_shuffle, read_table

Z_SCORE_COLUMNS = tuple(f"{name}_z" for name in rfmt.FEATURES)
PURCHASE_COLUMNS = ("invoice", "customer_id", "invoice_ts", *rfmt.AMOUNTS)


class Purchases:
    """Clean invoice lines and their derived tables, each built lazily and at most once.

    Deduplication is the only shuffle of full rows. Its result is materialized with only the
    required columns, so computing percentiles and features scans less data.
    """

    def __init__(
        self, materialized_lines: DataFrame, forecast_days: int = FORECAST_DAYS
    ) -> None:
        self.clean = materialized_lines
        self.forecast_days = forecast_days

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        forecast_days: int = FORECAST_DAYS,
        columns: Sequence[str] = PURCHASE_COLUMNS,
    ) -> "Purchases":
        """Read and clean ``invoice_lines``, and materialize the selected columns."""
        lines = clean_lines(read_table_for_shuffle(spark, data_dir, "invoice_lines"))
        return cls(
            materialize_for_aggregation(lines.select(*columns), "clean-lines"),
            forecast_days,
        )

    @cached_property
    def limits(self) -> dict[str, Limits]:
        """The capping limits for quantity and price."""
        return fit_limits(self.clean, rfmt.AMOUNTS)

    @cached_property
    def capped(self) -> DataFrame:
        """The lines with capped quantity and price, and the resulting ``total_price``."""
        return rfmt.with_total_price(cap_columns(self.clean, self.limits))

    @cached_property
    def cutoff(self) -> Column:
        """The start of the forecast window."""
        return rfmt.forecast_cutoff(self.clean, self.forecast_days)

    @cached_property
    def totals(self) -> DataFrame:
        """Checkpointed per-customer aggregates, over the full history and before the cutoff."""
        spark = self.clean.sparkSession
        capped_lines, cutoff = run_concurrently(
            spark, lambda: self.capped, lambda: self.cutoff
        )
        return checkpoint_dataframe(rfmt.customer_totals(capped_lines, cutoff))

    @cached_property
    def features(self) -> DataFrame:
        """Per-customer RFMT features over the full history."""
        return rfmt.customer_features(self.totals)

    @cached_property
    def examples(self) -> DataFrame:
        """Pre-cutoff features and repurchase labels for customers in the observation window."""
        return rfmt.repurchase_examples(self.totals)


def read_complete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``customer_features`` rows where all four RFMT features are finite."""
    return read_table(spark, data_dir, "customer_features").filter(
        all_finite(rfmt.FEATURES)
    )


def read_capped_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customers with complete features and cap the outliers in each feature."""
    customers = read_complete_customers(spark, data_dir)
    return cap_columns(customers, fit_limits(customers, rfmt.FEATURES))


def read_scaled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customers with complete features and return their IDs and capped-feature z-scores."""
    customers = read_complete_customers(spark, data_dir)
    scaled_customers = Scaler.fit(customers, rfmt.FEATURES).transform(customers)
    return scaled_customers.select("customer_id", *Z_SCORE_COLUMNS)


def read_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``customer_features`` rows that are valid training examples."""
    return get_valid_examples(read_table(spark, data_dir, "customer_features"))


def read_segment_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer segments assigned by account staff."""
    return read_table(spark, data_dir, "customer_segments")


def read_profile_centres(spark: SparkSession, data_dir: str) -> Centres:
    """Read the manually defined customer profile centroids, expressed as z-scores."""
    return Centres.from_frame(
        read_table(spark, data_dir, "profile_centres"), Z_SCORE_COLUMNS
    )
