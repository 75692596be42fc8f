"""Jobs that load, clean, audit and cap invoice lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import cleaning, outliers
from tillsight.operators.incremental import LineStore
from tillsight.operators.rfmt import AMOUNTS
from tillsight.plans.inputs import Purchases
from tillsight.reporting import log_summary
from tillsight.runtime import (
    checkpoint_dataframe,
    materialize_for_aggregation,
    ensure_parallelism,
)
from tillsight.sources import exports, headed_exports
from tillsight.sources.outputs import Outputs
from tillsight.sources.tables import (
    LINE_COLUMNS,
    read_table_for_shuffle,
    read_table,
    table_path,
)

CLEAN_COLUMNS = (*LINE_COLUMNS, "invoice_ts")
PRODUCT_LINE_COLUMNS = ("invoice", "stock_code", "customer_id", "invoice_ts", *AMOUNTS)


def load_export_files(
    outputs: Outputs, paths: Sequence[str], separator: str = exports.SEPARATOR
) -> DataFrame:
    """Parse export files into the ``loaded_lines`` table and return it.

    Both partitions are written in a single pass: typed lines to ``status=accepted``, and malformed
    lines, with their raw text and reject reason, to ``status=rejected``.
    """
    lines = exports.read_export_lines(outputs.spark, paths, separator)
    lines = ensure_parallelism(lines, "file_name", "line_no")
    parsed_df = exports.parse_export_lines(exports.filter_data_lines(lines), separator)
    return outputs.save("loaded_lines", parsed_df, partition_by=["status"])


def clean_with_report(
    lines: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Clean the lines, materialize the selected columns and log the row count after each rule."""
    customer_lines, guest_lines = cleaning.audit_customer_lines(lines)
    audited_df = customer_lines.select(*columns, "copies", "reason")
    audited_df = materialize_for_aggregation(audited_df, "audited-lines")
    funnel = cleaning.build_cleaning_funnel(
        audited_df.unionByName(guest_lines, allowMissingColumns=True)
    )
    log_summary("Lines left after each cleaning rule", funnel)
    return cleaning.get_accepted_lines(audited_df)


def load_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the yearly export files into one typed table, quarantining malformed lines.

    Returns one row per line, excluding headers and empty lines. Malformed lines have null fields
    and a ``reject_reason`` naming the first failed check: layout, quantity, price or customer_id.
    The saved table keeps their raw text so that the branch can be asked to correct them.
    """
    loaded_df = load_export_files(
        Outputs(spark, output_dir), [table_path(data_dir, "export_lines")]
    )
    return loaded_df.select("file_name", "line_no", *LINE_COLUMNS, "reject_reason")


def load_exports_by_header(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: Sequence[str] = ("export_lines.parquet",),
    separator: str = exports.SEPARATOR,
    date_formats: Sequence[str] = headed_exports.DATE_FORMATS,
) -> DataFrame:
    """Load exports with varying column orders and date formats into one typed table.

    ``files`` lists text files, glob patterns or landing tables relative to ``data_dir``. Returns
    one row per non-empty data line, with a parsed ``invoice_ts`` or a ``reject_reason``.
    ``typed_lines`` stores accepted lines, and rejected lines with their raw text. Files missing a
    column other than Description or Country are rejected and listed in the ``refused_files`` table.
    """
    outputs = Outputs(spark, output_dir)
    lines = exports.read_raw_lines(spark, [f"{data_dir}/{name}" for name in files])
    headers = checkpoint_dataframe(headed_exports.parse_file_headers(lines, separator))
    lines = ensure_parallelism(lines, "file_name", "line_no")
    parsed_df = headed_exports.parse_by_header(lines, headers, separator, date_formats)
    loaded_df = outputs.save("typed_lines", parsed_df, partition_by=["status"])
    rejected_files = outputs.save(
        "refused_files", headed_exports.refused_files(loaded_df, headers)
    )
    log_summary("Refused files", rejected_files.orderBy("file_name"))
    return loaded_df.drop("line_text", "status")


def load_and_clean_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw export files and return clean purchase lines in one run.

    Yearly files overlap, so lines are deduplicated across files. Equivalent to running
    ``clean_transactions`` on the well-formed lines.
    """
    loaded_df = load_export_files(
        Outputs(spark, output_dir), [table_path(data_dir, "export_lines")]
    )
    return clean_with_report(exports.accepted_lines(loaded_df))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop guests, duplicates, cancellations, service codes, non-positive amounts and bad dates.

    The remaining lines are purchases with a customer ID and a valid timestamp. Returns the eight
    source columns unchanged, plus the parsed ``invoice_ts``.
    """
    return clean_with_report(read_table_for_shuffle(spark, data_dir, "invoice_lines"))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, before and after dropping lines without a customer.

    Used for initial profiling. Nulls and NaN prices count as missing; blank strings do not. Only
    columns with missing values are reported, ranked within the "raw" and "with_customer" stages.
    """
    return cleaning.count_missing_values(read_table(spark, data_dir, "invoice_lines"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many lines each cleaning rule removes and leaves.

    One row per rule in the order in which they apply, after step 0 with the raw count. A rule that
    suddenly removes far more than usual points to a broken export.
    """
    lines = read_table_for_shuffle(spark, data_dir, "invoice_lines")
    return cleaning.build_cleaning_funnel(cleaning.audit_lines(lines))


def rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save an audit table of all lines rejected during cleaning, partitioned by reason.

    Returns one row per distinct line and reason, with the number of rejected rows as ``n_rows``.
    Together with the clean lines, this accounts for every raw line.
    """
    audited_df = cleaning.audit_lines(
        read_table_for_shuffle(spark, data_dir, "invoice_lines")
    )
    rejected_df = cleaning.get_rejected_lines(audited_df).hint("rebalance", "reason")
    return Outputs(spark, output_dir).save(
        "rejected_lines", rejected_df, partition_by=["reason"]
    )


def outlier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the capping limits for quantity and price, and count the lines outside them.

    Returns one row per column. The limits extend 1.5 * (p99 - p01) beyond the exact 1st and 99th
    percentiles of the clean lines, so only data entry errors and extreme orders fall outside them.
    """
    purchases = Purchases.read(spark, data_dir, columns=AMOUNTS)
    return outliers.limit_report(purchases.clean, purchases.limits)


def approx_outlier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the capping limits for quantity and price in a single pass.

    Cheaper than ``outlier_thresholds`` because the clean lines are not materialized. Each
    percentile has a rank error of at most 0.02% of the row count.
    """
    lines = cleaning.clean_lines(
        read_table_for_shuffle(spark, data_dir, "invoice_lines")
    )
    return outliers.estimate_limits(lines, AMOUNTS)


def capped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap quantity and price outliers in the clean lines, and add each line's total.

    Returns one row per clean line. Capping rather than dropping keeps the purchase in a customer's
    history without letting one mistyped price dominate their monetary value.
    """
    return Purchases.read(spark, data_dir, columns=PRODUCT_LINE_COLUMNS).capped


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for quantity and price, before and after capping.

    Returns one row per column and stage ("clean" or "capped") with quartiles, outlier count and
    whiskers. The IQR rule flags far more lines than capping changes.
    """
    lines = Purchases.read(spark, data_dir, columns=AMOUNTS).clean
    return outliers.box_plots(lines, AMOUNTS, before="clean").selectExpr(
        "* EXCEPT (whisker_low, whisker_high, n_low, n_high)",
        "n_low + n_high AS n_outliers",
        "whisker_low",
        "whisker_high",
    )


def iqr_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean lines whose quantity or price is an outlier under the IQR rule.

    Amounts are not capped. ``quantity_outlier`` and ``price_outlier`` flag values more than
    1.5 interquartile ranges below the first quartile or above the third.
    """
    lines = Purchases.read(spark, data_dir, columns=PRODUCT_LINE_COLUMNS).clean
    return outliers.flag_outliers(lines, AMOUNTS).filter(
        "quantity_outlier OR price_outlier"
    )


def merge_new_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently merge new lines from the feed into the stored clean lines.

    The first run performs an initial load from the exports. Returns all stored lines, with
    ``origin`` "export", or "feed" for lines added later. There is no cutoff for late-arriving data.
    """
    store = LineStore(spark, Outputs(spark, output_dir).path("lines"))
    store.initialise(read_table_for_shuffle(spark, data_dir, "invoice_lines"))
    store.merge(read_table(spark, data_dir, "invoice_feed"))
    return store.read()
