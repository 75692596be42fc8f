"""Incrementally update the stored invoice lines and customer totals as new lines arrive.

Each step commits one table version, and the next run resumes from the committed state. Updates are
therefore idempotent: they can be retried, split or interrupted without double-counting a line.
Concurrent updates to the same store are not supported.
"""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import rfmt
from tillsight.operators.cleaning import clean_lines
from tillsight.operators.lookups import null_safe_anti_join
from tillsight.operators.outliers import Limits, cap_columns, fit_limits
from tillsight.runtime import (
    checkpoint_dataframe,
    collect_bounded,
    create_small_dataframe,
)
from tillsight.sources.tables import LINE_COLUMNS
from tillsight.sources.versioned import AppendTable, KeyedTable, SnapshotTable

# Upper bounds assuming four-digit years.
MAX_QUARTERS = 4 * 9999
MAX_MONTHS = 12 * 9999


def filter_to_changed_days(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter to rows whose ``invoice_day`` appears in ``changes``, pruning by ``month`` first."""
    months = collect_bounded(changes.select("month").distinct(), MAX_MONTHS, "months")
    pruned = existing.filter(F.col("month").isin([row.month for row in months]))
    # Safe to broadcast: there are fewer than four million possible days.
    days = F.broadcast(changes.select("invoice_day").distinct())
    return pruned.join(days, "invoice_day", "left_semi")


class LineStore:
    """Table of cleaned invoice lines, each tagged with its ``origin``: "export" or "feed".

    Duplicate lines share a date, so a merge reads only the incoming batch's quarter partitions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = AppendTable(spark, path, partition_by=["quarter"])

    def initialise(self, export_lines: DataFrame) -> None:
        """Clean and load the export lines, unless the table already exists."""
        if not self.table.exists():
            self.table.append(self._prepared(export_lines, "export"))

    def merge(self, incoming_lines: DataFrame) -> None:
        """Clean incoming lines and append those not yet stored, however late they arrive."""
        lines = checkpoint_dataframe(self._prepared(incoming_lines, "feed"))
        quarters = collect_bounded(
            lines.select("quarter").distinct(), MAX_QUARTERS, "quarters"
        )
        existing = self.table.read().filter(
            F.col("quarter").isin([row.quarter for row in quarters])
        )
        self.table.append(null_safe_anti_join(lines, existing, LINE_COLUMNS))

    def read(self) -> DataFrame:
        """Return all stored lines."""
        return self.table.read().drop("quarter")

    @staticmethod
    def _prepared(lines: DataFrame, origin: str) -> DataFrame:
        quarter = F.year("invoice_ts") * 10 + F.quarter("invoice_ts")
        return clean_lines(lines).withColumns(
            {"origin": F.lit(origin), "quarter": quarter}
        )


class CustomerStore:
    """Store of customer totals, their source lines and the limits used to cap outliers.

    The limits are fitted once, on the export, so that an update never changes the contribution of
    earlier lines. The totals table's version is the latest lines table version it includes.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self.lines = LineStore(spark, f"{base_path}/lines")
        self._limits = SnapshotTable(spark, f"{base_path}/limits")
        self._totals = KeyedTable(spark, f"{base_path}/totals", ["customer_id"])
        self._invoices = AppendTable(spark, f"{base_path}/invoices")

    def initialise(self, export_lines: DataFrame) -> None:
        """Run the initial load from the export lines, skipping tables that already exist."""
        self.lines.initialise(export_lines)
        lines = self.lines.table.read(range(1))
        if not self._limits.exists():
            rows = [
                (name, *astuple(limits))
                for name, limits in fit_limits(lines, rfmt.AMOUNTS).items()
            ]
            schema = "column_name string, p01 double, p99 double"
            self._limits.replace(create_small_dataframe(self.spark, rows, schema))
        if not self._invoices.exists():
            self._invoices.append(
                _distinct_invoices(lines).orderBy("invoice", "customer_id")
            )
        if not self._totals.exists():
            totals = rfmt.customer_totals(self._priced(lines))
            self._totals.upsert(
                totals.withColumn("change_type", F.lit("aged")), version=0
            )

    def update(self, incoming_lines: DataFrame) -> None:
        """Merge incoming lines, then upsert totals for customers with new lines."""
        self.lines.merge(incoming_lines)
        applied_version = max(self._totals.versions())
        latest_version = max(self.lines.table.versions())
        new_lines = self.lines.table.read(
            range(applied_version + 1, latest_version + 1)
        )

        new_invoices = self.unseen_invoices(
            checkpoint_dataframe(_distinct_invoices(new_lines)), applied_version
        )
        invoice_counts = (
            self._invoices.append(new_invoices, latest_version)
            .groupBy("customer_id")
            .count()
        )
        updated_totals = (
            rfmt.customer_totals(self._priced(new_lines))
            .alias("new")
            .join(invoice_counts, "customer_id", "left")
            .join(self._totals.read().alias("old"), "customer_id", "left")
            .selectExpr(
                "customer_id",
                "least(old.first_ts, new.first_ts) AS first_ts",
                "greatest(old.last_ts, new.last_ts) AS last_ts",
                "coalesce(old.frequency, 0) + coalesce(count, 0) AS frequency",
                "coalesce(old.monetary, 0) + new.monetary AS monetary",
                "if(change_type IN ('aged', 'updated'), 'updated', 'inserted') AS change_type",
            )
        )
        self._totals.upsert(updated_totals, latest_version)

    def unseen_invoices(self, invoices: DataFrame, version: int) -> DataFrame:
        """Return the customer invoices not yet counted in the totals as of ``version``.

        Invoice numbers increase over time, so a range filter lets the scan skip most stored files.
        """
        min_invoice, max_invoice = invoices.agg(
            F.min("invoice"), F.max("invoice")
        ).first()
        existing = self._invoices.read(range(version + 1))
        candidates = existing.filter(
            F.col("invoice").between(F.lit(min_invoice), F.lit(max_invoice))
        )
        return null_safe_anti_join(invoices, candidates, invoices.columns)

    def features(self) -> DataFrame:
        """Return each customer's features as of one day after the latest stored line.

        ``change_type`` is "inserted" for customers with only feed lines, "updated" for those with
        both feed and export lines, and "aged" for the rest, for whom only recency changes.
        """
        customers = rfmt.with_recency_and_interval(self._totals.read())
        return customers.select("customer_id", *rfmt.FEATURES, "change_type")

    def _priced(self, lines: DataFrame) -> DataFrame:
        limit_rows = collect_bounded(
            self._limits.read(), len(rfmt.AMOUNTS), "capped columns"
        )
        limits = {name: Limits(*percentiles) for name, *percentiles in limit_rows}
        return rfmt.with_total_price(cap_columns(lines, limits))


def _distinct_invoices(lines: DataFrame) -> DataFrame:
    return lines.select("customer_id", "invoice").dropna().distinct()
