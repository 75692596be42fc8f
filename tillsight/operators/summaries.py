"""Summary tables with one row per input column, computed in a single pass."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summary_rows(
    df: DataFrame, rows: Iterable[Mapping[str, Column | str | float]]
) -> DataFrame:
    """Evaluate rows of aggregates and literals over ``df``. Empty input produces no rows."""
    structs = [
        F.struct(*(F.lit(v).alias(name) for name, v in row.items())) for row in rows
    ]
    aggregated = df.agg(
        F.count("*").alias("n_rows"), F.array(*structs).alias("records")
    )
    return aggregated.filter("n_rows > 0").select(F.inline("records"))
