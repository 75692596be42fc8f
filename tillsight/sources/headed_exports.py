"""Export files that differ in their columns and date formats, each read by its own header.

A file whose header cannot be used does not stop the load. Its lines are set aside like any other
malformed line, so one branch's mistake does not hold up the rest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import INVOICE_DATE_FORMAT, parse_exact_date
from tillsight.operators.lookups import join_lookup
from tillsight.sources import exports
from tillsight.sources.exports import NUMBER_PATTERNS, SEPARATOR

DATE_FORMATS = (INVOICE_DATE_FORMAT, "yyyy-MM-dd HH:mm:ss")

# The typed columns, and the exact names under which a header lists them.
COLUMN_HEADERS = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_ts": "InvoiceDate",
    "price": "Price",
    "customer_id": "Customer ID",
    "country": "Country",
}
REQUIRED_HEADERS = [
    name for name in COLUMN_HEADERS.values() if name not in ("Description", "Country")
]


def parse_file_headers(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """For each file that has a first line: ``n_fields``, ``places`` and ``missing_columns``.

    The places are those of ``HEADINGS``, from 0, or -1 where absent. Of a repeated name the first
    counts. A badly quoted header names nothing.
    """
    text = F.regexp_replace("line_text", r"\A\uFEFF|\r\z", "")
    fields = exports.split_fields(text, separator)
    names = F.coalesce(F.transform(fields, exports.unquote), F.array())
    places = (
        F.array_position("names", name).cast("int") - 1
        for name in COLUMN_HEADERS.values()
    )
    return (
        lines.filter("line_no = 1")
        .withColumn("names", names)
        .select(
            "file_name",
            F.array_size("names").alias("n_fields"),
            F.array(*places).alias("places"),
            F.array_except(F.lit(REQUIRED_HEADERS), "names").alias("missing_columns"),
        )
    )


def parse_by_header(
    lines: DataFrame,
    headers: DataFrame,
    separator: str = SEPARATOR,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Type every line but headers and empty ones, or give the first ``reject_reason`` it meets.

    The reasons are header, layout, quantity, price, customer_id and date. Lines whose ``status`` is
    "rejected" keep their text and have no fields. The first date format that fits a date reads it.
    """
    if not date_formats:
        raise ValueError("at least one date format is needed")
    cells = ", ".join(
        f"get(fields, places[{i}]) AS cell_{name}"
        for i, name in enumerate(COLUMN_HEADERS)
    )
    cells = f"array_size(fields) <=> n_fields AS is_complete, {cells}"
    times = (parse_exact_date(F.col("raw_invoice_ts"), form) for form in date_formats)
    values = {name: exports.parse_field(name) for name in COLUMN_HEADERS}
    values["invoice_ts"] = F.coalesce(*times)

    reason = F.when(~F.array_size("missing_columns").eqNullSafe(0), "header")
    reason = reason.when(~F.col("is_complete"), "layout")
    for name, fault in [*zip(NUMBER_PATTERNS, NUMBER_PATTERNS), ("invoice_ts", "date")]:
        reason = reason.when(F.isnotnull(f"raw_{name}") & F.isnull(name), fault)
    return (
        join_lookup(
            exports.filter_data_lines(lines),
            headers,
            ["file_name"],
            spread_by=["line_no"],
        )
        .withColumn("text", exports.strip_trailing_cr())
        .withColumn("fields", exports.split_fields(F.col("text"), separator))
        # Behind a generator the line is split once, instead of again for every field.
        .selectExpr("* EXCEPT (fields)", f"inline(array(struct({cells})))")
        .withColumns(
            {
                f"raw_{name}": exports.unquote(F.col(f"cell_{name}"))
                for name in COLUMN_HEADERS
            }
        )
        .withColumns(values)
        .withColumn("reject_reason", reason)
        .selectExpr(
            "file_name",
            "line_no",
            *(
                f"if(reject_reason IS NULL, {name}, NULL) AS {name}"
                for name in COLUMN_HEADERS
            ),
            "if(reject_reason IS NULL, NULL, line_text) AS line_text",
            "reject_reason",
            "if(reject_reason IS NULL, 'accepted', 'rejected') AS status",
        )
    )


def refused_files(parsed: DataFrame, headers: DataFrame) -> DataFrame:
    """Each file without a usable header, its ``missing_columns`` and the lines that it loses."""
    lost = parsed.filter("status = 'rejected' AND reject_reason = 'header'").groupBy(
        "file_name"
    )
    faulty = headers.filter(F.array_size("missing_columns") > 0)
    return faulty.join(lost.count(), "file_name", "full").select(
        "file_name",
        F.coalesce("missing_columns", F.lit(REQUIRED_HEADERS)).alias("missing_columns"),
        F.coalesce("count", F.lit(0)).alias("n_lines"),
    )
