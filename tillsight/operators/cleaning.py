"""Invoice line cleaning, with an audit of the rejected lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import parse_invoice_date
from tillsight.functions.numeric import all_finite, all_of
from tillsight.functions.ranking import rank_descending
from tillsight.operators.copies import deduplicate_with_counts, distinct_rows
from tillsight.sources.tables import LINE_COLUMNS, require_columns

# Non-product stock codes: postage, discounts, manual entries, fees and commissions.
NOISE_CODES = ("POST", "D", "M", "BANK CHARGES", "PADS", "DOT", "CRUK")
CANCELLATION_PREFIX = "C"

# Rejection reasons, in the order the rules are applied.
REJECTION_REASONS = (
    "no_customer",
    "duplicate",
    "cancelled",
    "noise_code",
    "non_positive",
    "bad_date",
)


def _validation_rules(noise_codes: Sequence[str]) -> dict[str, Column]:
    """Return the pass condition for each rule on the raw columns, keyed by rejection reason."""
    invoice = F.col("invoice")
    stock_code = F.col("stock_code")
    return {
        "no_customer": F.isnotnull("customer_id"),
        "cancelled": invoice.isNull() | ~invoice.startswith(CANCELLATION_PREFIX),
        "noise_code": stock_code.isNull()
        | ~F.upper(stock_code).isin(list(noise_codes)),
        "non_positive": F.expr("quantity > 0 AND price > 0")
        & all_finite(["quantity", "price"]),
    }


def _filter_by_rules(lines: DataFrame, noise_codes: Sequence[str]) -> DataFrame:
    require_columns(lines, LINE_COLUMNS, "invoice lines")
    return lines.select(*LINE_COLUMNS).filter(
        all_of(_validation_rules(noise_codes).values())
    )


def _with_invoice_ts(lines: DataFrame) -> DataFrame:
    if dict(lines.dtypes)["invoice_date"] != "string":
        return lines.withColumn(
            "invoice_ts", F.col("invoice_date").cast("timestamp_ntz")
        )
    # explode() blocks predicate pushdown, so the date is parsed once rather than in every filter.
    parsed = F.array(parse_invoice_date(F.col("invoice_date")))
    return lines.withColumn("invoice_ts", F.explode(parsed))


def valid_lines(
    lines: DataFrame, noise_codes: Sequence[str] = NOISE_CODES
) -> DataFrame:
    """Filter like ``clean_lines`` without deduplicating. Needs no shuffle or streaming state."""
    return _with_invoice_ts(_filter_by_rules(lines, noise_codes)).filter(
        "invoice_ts IS NOT NULL"
    )


def clean_lines(
    lines: DataFrame, noise_codes: Sequence[str] = NOISE_CODES
) -> DataFrame:
    """Return deduplicated purchase lines with an ``invoice_ts`` column. Supports streaming.

    Drops guest lines, cancellations, non-product codes, non-positive amounts and unparseable dates.
    For other date formats, parse ``invoice_date`` first: timestamps are used as is.
    """
    max_rows = None if lines.isStreaming else lines.count()
    deduplicated_df = distinct_rows(_filter_by_rules(lines, noise_codes), max_rows)
    return _with_invoice_ts(deduplicated_df).filter("invoice_ts IS NOT NULL")


def audit_lines(
    lines: DataFrame, noise_codes: Sequence[str] = NOISE_CODES
) -> DataFrame:
    """Return each distinct line with its count (``copies``) and first failed rule (``reason``).

    The clean lines, the funnel and the audit table can all be derived from this single shuffle.
    """
    require_columns(lines, LINE_COLUMNS, "invoice lines")
    rules = {**_validation_rules(noise_codes), "bad_date": F.isnotnull("invoice_ts")}
    reason = F.coalesce(
        *(F.when(passed, None).otherwise(name) for name, passed in rules.items())
    )
    deduplicated_df = deduplicate_with_counts(lines.select(*LINE_COLUMNS))
    return _with_invoice_ts(deduplicated_df).withColumn("reason", reason)


def audit_customer_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the audited customer lines and a single row with the guest line count as ``copies``.

    The funnel only needs the count of guest lines, so they are filtered out at the scan.
    """
    guest_count_df = lines.filter("customer_id IS NULL").agg(
        F.count("*").alias("copies")
    )
    return audit_lines(lines.filter("customer_id IS NOT NULL")), guest_count_df


def get_accepted_lines(audit_df: DataFrame) -> DataFrame:
    """Return the audited lines that pass every rule: the same rows as ``clean_lines``."""
    return audit_df.filter("reason IS NULL").drop("copies", "reason")


def get_rejected_lines(audit_df: DataFrame) -> DataFrame:
    """Return one row per distinct line and reason, with the rejected row count as ``n_rows``."""
    rejections_sql = """inline(array(
        named_struct('reason', reason, 'n_rows', if(customer_id IS NULL, copies, 1)),
        named_struct('reason', 'duplicate', 'n_rows', if(customer_id IS NULL, 0, copies - 1))))"""
    return audit_df.selectExpr(*LINE_COLUMNS, rejections_sql).filter(
        "reason IS NOT NULL AND n_rows > 0"
    )


def build_cleaning_funnel(audit_df: DataFrame) -> DataFrame:
    """Count the rows removed by and remaining after each rule. Step 0 is the raw count."""
    removed_sql = {
        reason: f"count_if(reason = '{reason}')" for reason in REJECTION_REASONS
    }
    removed_sql["no_customer"] = "sum(copies) FILTER (WHERE customer_id IS NULL)"
    removed_sql["duplicate"] = "sum(copies - 1) FILTER (WHERE customer_id IS NOT NULL)"
    totals_df = audit_df.selectExpr(
        "coalesce(sum(copies), 0) AS raw",
        *(
            f"coalesce({count_sql}, 0) AS {reason}"
            for reason, count_sql in removed_sql.items()
        ),
    )
    steps = ["0, 'raw', raw, 0L"] + [
        f"{step_no}, '{reason}', raw - {' - '.join(REJECTION_REASONS[:step_no])}, {reason}"
        for step_no, reason in enumerate(REJECTION_REASONS, start=1)
    ]
    return totals_df.selectExpr(
        f"stack({len(steps)}, {', '.join(steps)}) AS (step_no, step_name, n_rows, n_removed)"
    )


def count_missing_values(lines: DataFrame) -> DataFrame:
    """Count nulls and NaNs per affected column, for all lines and for lines with a customer."""

    def count_missing(name: str, dtype: str) -> Column:
        is_missing = (
            F.isnull(name) | F.isnan(name)
            if dtype in ("float", "double")
            else F.isnull(name)
        )
        return F.struct(
            F.lit(name).alias("column_name"), F.count_if(is_missing).alias("n_missing")
        )

    counts_df = lines.groupBy(F.isnull("customer_id").alias("is_guest")).agg(
        F.count("*").alias("n_rows"),
        F.array(*(count_missing(name, dtype) for name, dtype in lines.dtypes)).alias(
            "counts"
        ),
    )
    stages = F.expr(
        "explode(if(is_guest, array('raw'), array('raw', 'with_customer')))"
    )
    return (
        counts_df.withColumn("stage", stages)
        .select("stage", "n_rows", F.inline("counts"))
        .groupBy("stage", "column_name")
        .agg(F.sum("n_missing").alias("n_missing"), F.sum("n_rows").alias("n_rows"))
        .filter("n_missing > 0")
        .withColumn(
            "missing_rank", rank_descending("n_missing", ["column_name"], ["stage"])
        )
    )
