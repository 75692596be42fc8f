"""Test helpers for writing small tables, running jobs and SQL on them, and comparing results."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.tables import TABLE_FIELDS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def as_arrow(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the schema of the named input table."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_FIELDS[name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Append a Parquet file with the given rows to each named table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Spark ignores hidden files, so a running stream never reads a partially written file.
        pq.write_table(as_arrow(name, rows), table_dir / ".arriving")
        (table_dir / ".arriving").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as conn:
        for name in TABLE_FIELDS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(conn.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared to nine significant digits. NaN and null are distinct.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    doubles_last = sorted(actual.schema, key=lambda field: field.type == pa.float64())
    sort_keys = [(field.name, "ascending") for field in doubles_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        for value, expected_value in zip(
            actual[name].to_pylist(), expected[name].to_pylist()
        ):
            if value != expected_value:
                approx = pytest.approx(expected_value, rel=1e-9, abs=1e-11, nan_ok=True)
                assert (
                    isinstance(value, float) and value == approx
                ), f"{name}: {value} != {expected_value}"


class JobResults:
    """Run jobs concurrently, which is much faster on small tables, and cache their results.

    A job's exception is re-raised in the test that requests its result.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, jobs: Iterable[Callable]
    ) -> None:
        def run(job: Callable) -> pa.Table:
            return job(spark, data_dir).toArrow()

        with ThreadPoolExecutor(4) as pool:
            self._futures = {job: pool.submit(run, job) for job in jobs}

    def table(self, job: Callable) -> pa.Table:
        return self._futures[job].result()

    def __getitem__(self, job: Callable) -> pd.DataFrame:
        """Return the job's result as a pandas DataFrame sorted by its first column."""
        pdf = self.table(job).to_pandas()
        return pdf.sort_values(pdf.columns[0], ignore_index=True)
