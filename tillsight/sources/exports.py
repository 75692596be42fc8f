"""Read delimited export files and parse each line into typed fields or a reject reason.

Spark's CSV reader tolerates malformed quoting and does not track source line numbers. Auditing
requires the file, line number and reject reason, so lines are read as text and then split.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.operators.lookups import join_lookup
from tillsight.runtime import checkpoint_dataframe, materialize_parquet
from tillsight.sources.tables import LINE_COLUMNS, LINE_FIELDS, TABLE_FIELDS

SEPARATOR = ";"

# Normalized header name for each column. Matching ignores case, whitespace, quotes and underscores.
HEADER_NAMES = tuple(name.replace("_", "") for name in LINE_COLUMNS)

# Regex patterns for the numeric fields, in validation order.
NUMBER_PATTERNS = {
    "quantity": r"\A(-?[0-9]+)\z",
    "price": r"\A(-?[0-9]+(?:\.[0-9]+)?)\z",
    "customer_id": r"\A([0-9]{1,18})(?:\.0)?\z",
}


def read_export_lines(
    spark: SparkSession, paths: Sequence[str], separator: str = SEPARATOR
) -> DataFrame:
    """Read and union exports as rows of ``file_name``, ``line_no`` and ``line_text``.

    A path may refer to text files (a file, directory or glob) or, if it ends in ``.parquet``, to
    lines already ingested with this schema. Lines from text files also get their header's
    ``layout``, so columns may appear in any order. A missing column raises ``ValueError``.
    """
    return _read_and_union_exports(
        spark, paths, partial(_with_layouts, separator=separator)
    )


def read_raw_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read exports like ``read_export_lines``, but without parsing headers."""
    return _read_and_union_exports(spark, paths, lambda lines: lines)


def _read_and_union_exports(
    spark: SparkSession,
    paths: Sequence[str],
    transform_text: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    if not paths:
        raise ValueError("no export files were given")
    parquet_paths = [path for path in paths if path.rstrip("/").endswith(".parquet")]
    text_paths = [path for path in paths if path not in parquet_paths]
    dfs = (
        [spark.read.parquet(*parquet_paths).select(*TABLE_FIELDS["export_lines"])]
        if parquet_paths
        else []
    )
    if text_paths:
        dfs.append(transform_text(_read_numbered_lines(spark, text_paths)))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _read_numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read and number each file's lines, using cumulative per-split offsets to avoid a sort."""
    lines = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    lines = materialize_parquet(lines, "export-lines")
    split_stats = lines.groupBy("file_name", "split").agg(
        F.count("*").alias("n_lines"), F.min("serial").alias("first_serial")
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offset = cumulative_lines - F.col("n_lines") + 1 - F.col("first_serial")
    offsets = split_stats.select("file_name", "split", offset.alias("by"))
    return join_lookup(
        lines, offsets, ["file_name", "split"], spread_by=["serial"]
    ).selectExpr("file_name", "serial + by AS line_no", "line_text")


def _with_layouts(numbered: DataFrame, separator: str) -> DataFrame:
    layouts = _parse_header_layouts(numbered.filter("line_no = 1"), separator)
    return join_lookup(numbered, layouts, ["file_name"], spread_by=["line_no"])


def _parse_header_layouts(headers: DataFrame, separator: str) -> DataFrame:
    """Return each file's field count and the positions of the eight required columns."""
    header_text = F.regexp_replace("line_text", r"\A\uFEFF|\r\z", "")
    fields = split_fields(header_text, separator)
    names = F.transform(
        fields, lambda name: F.lower(F.regexp_replace(name, r'[\s"_]', ""))
    )
    positions = F.array(
        *(F.array_position(names, name).cast("int") - 1 for name in HEADER_NAMES)
    )
    layout = F.struct(F.array_size(names).alias("n_fields"), positions.alias("places"))
    layouts = checkpoint_dataframe(headers.withColumn("layout", layout))
    if invalid_header := layouts.filter(
        "coalesce(array_min(layout.places), -1) < 0"
    ).first():
        raise ValueError(
            f"{invalid_header.file_name}: a column is missing from {invalid_header.line_text!r}"
        )
    return layouts.select("file_name", "layout")


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out headers and empty lines."""
    return lines.filter(~_is_skipped())


def parse_export_lines(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Add ``status``, ``reject_reason`` and the eight typed fields to every raw line.

    The status is "skipped" for headers and empty lines, "rejected" for malformed lines, and
    "accepted" otherwise. Typed fields are populated only for accepted lines, and the raw text is
    retained only for rejected lines. Supports streaming DataFrames and requires no shuffle.
    """
    n_fields, positions = len(LINE_COLUMNS), range(len(LINE_COLUMNS))
    if "layout" in lines.columns:
        n_fields = f"coalesce(layout.n_fields, {n_fields})"
        positions = [
            f"coalesce(layout.places[{position}], {position})" for position in positions
        ]
    fields_sql = ", ".join(
        f"get(fields, {i}) AS cell_{name}" for i, name in zip(positions, LINE_COLUMNS)
    )
    fields_sql = f"array_size(fields) <=> {n_fields} AS is_complete, {fields_sql}"
    parsed = (
        lines.withColumn("text", strip_trailing_cr())
        .withColumn("fields", split_fields(F.col("text"), separator))
        # The inline generator ensures each line is split once, not again in every field filter.
        .selectExpr(*lines.columns, f"inline(array(struct({fields_sql})))")
        .withColumns(
            {f"raw_{name}": unquote(F.col(f"cell_{name}")) for name in LINE_COLUMNS}
        )
        .withColumns({name: parse_field(name) for name in LINE_COLUMNS})
    )

    is_skipped = _is_skipped()
    reason = F.when(is_skipped, None).when(~F.col("is_complete"), "layout")
    for name in NUMBER_PATTERNS:
        reason = reason.when(F.expr(f"raw_{name} IS NOT NULL AND {name} IS NULL"), name)
    status = F.when(is_skipped, "skipped").when(F.isnull("reject_reason"), "accepted")
    return (
        parsed.withColumn("reject_reason", reason)
        .withColumn("status", status.otherwise("rejected"))
        .selectExpr(
            "file_name",
            "line_no",
            *(
                f"if(status = 'accepted', {name}, NULL) AS {name}"
                for name in LINE_COLUMNS
            ),
            "if(status = 'rejected', line_text, NULL) AS line_text",
            "reject_reason",
            "status",
        )
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the accepted lines with their source file and line number."""
    return parsed.filter("status = 'accepted'").select(
        "file_name", "line_no", *LINE_COLUMNS
    )


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their raw text and reject reason."""
    rejected = parsed.filter("status = 'rejected'")
    return rejected.select("file_name", "line_no", "line_text", "reject_reason")


def count_lines_per_file(parsed: DataFrame) -> DataFrame:
    """Count the total, skipped, rejected and accepted lines in each file."""
    statuses = ("skipped", "rejected", "accepted")
    counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in statuses
    ]
    return parsed.groupBy("file_name").agg(F.count("*").alias("n_lines"), *counts)


def _is_skipped() -> Column:
    return (F.col("line_no") == 1) | F.col("line_text").isin("", "\r")


def strip_trailing_cr() -> Column:
    """Strip a single trailing carriage return from ``line_text``, if present."""
    text = F.col("line_text")
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def split_fields(text: Column, separator: str) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    if len(separator) != 1 or separator in '"\r\n':
        raise ValueError(
            "the separator must be one character other than a quote or line break"
        )
    sep_pattern = re.escape(separator)
    # Possessive quantifiers never backtrack, so very long fields cannot overflow the stack.
    field = rf'"(?:[^"]++|"")*+"|(?!")[^{sep_pattern}]*+'
    terminated_text = F.concat(text, F.lit(separator))
    has_valid_quoting = terminated_text.rlike(rf"\A(?:(?:{field}){sep_pattern})++\z")
    return F.when(~text.contains('"'), F.split(text, sep_pattern)).when(
        has_valid_quoting,
        F.regexp_extract_all(terminated_text, F.lit(f"({field}){sep_pattern}")),
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Return null for an empty field."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_field(name: str) -> Column:
    """Return ``raw_<name>``, cast to its type if numeric. Malformed numbers become null."""
    raw_value = F.col(f"raw_{name}")
    if name not in NUMBER_PATTERNS:
        return raw_value
    return F.regexp_extract(raw_value, NUMBER_PATTERNS[name], 1).try_cast(
        LINE_FIELDS[name]
    )
