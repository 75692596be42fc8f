"""Schemas and readers for input tables, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillsight.runtime import task_count

LINE_FIELDS = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "string",
    "price": "double",
    "customer_id": "bigint",
    "country": "string",
}
LINE_COLUMNS = tuple(LINE_FIELDS)

TABLE_FIELDS = {
    "invoice_lines": LINE_FIELDS,
    "export_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "invoice_feed": {
        "delivery_id": "bigint",
        "received_at": "timestamp_ntz",
        **LINE_FIELDS,
    },
    "customer_features": {
        "customer_id": "bigint",
        "recency": "int",
        "frequency": "int",
        "monetary": "double",
        "t": "double",
        "will_return": "int",
    },
    "customer_segments": {
        "customer_id": "bigint",
        "scheme": "string",
        "segment_id": "bigint",
    },
    "score_log": {
        "customer_id": "bigint",
        "scheme": "string",
        "segment_id": "bigint",
        "balanced": "boolean",
        "model_type": "string",
        "actual": "int",
        "score": "double",
    },
    "segment_names": {
        "scheme": "string",
        "segment_id": "bigint",
        "segment_name": "string",
        "display_order": "int",
    },
    "profile_centres": {
        "centre_id": "bigint",
        "recency_z": "double",
        "frequency_z": "double",
        "monetary_z": "double",
        "t_z": "double",
    },
}


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Fail fast with a ``ValueError`` listing all missing columns."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise ValueError(f"{source_name}: missing columns {', '.join(missing_columns)}")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, check for the required columns and cast them to their declared types."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, table_name)), table_name
    )


def read_table_for_shuffle(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Like ``read_table``, but with about a million rows per task, or one row group if larger.

    Spark sizes input splits by compressed bytes, and in a wide shuffle a task holds its entire split
    in memory. The split count is therefore based on the row count, regardless of the number of files.
    """
    df = read_table(spark, data_dir, table_name)
    num_splits = task_count(spark, df.count())
    if num_splits <= spark.sparkContext.defaultParallelism:
        return df
    # The empty left side of the union keeps downstream operations in the caller's session.
    return df.limit(0).union(
        read_table(_create_session_with_splits(spark, num_splits), data_dir, table_name)
    )


def _create_session_with_splits(spark: SparkSession, num_splits: int) -> SparkSession:
    """Create a session with ``spark``'s config and a target split count, which no read option sets."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items() - inherited_conf.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.minPartitionNum", num_splits)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select the table's declared columns in schema order and cast them to their declared types."""
    fields = TABLE_FIELDS[table_name]
    require_columns(df, fields, table_name)
    return df.selectExpr(
        *(f"cast({c} AS {data_type}) AS {c}" for c, data_type in fields.items())
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream using its declared schema."""
    schema = ", ".join(
        f"{column} {data_type}"
        for column, data_type in TABLE_FIELDS[table_name].items()
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A literal path must be a directory; braces make it a glob, which can also match a single file.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))
