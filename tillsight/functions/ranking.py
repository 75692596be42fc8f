"""Ranking for summary tables, which have one row per segment or model rather than per customer."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def rank_descending(
    column: str, tie_breakers: Sequence[str], within: Sequence[str] = ()
) -> Column:
    """Number rows from 1 by ``column`` descending, nulls last, compared to nine decimal places."""
    order = F.round(column, 9).desc_nulls_last()
    return F.row_number().over(
        Window.partitionBy(*within).orderBy(order, *tie_breakers)
    )
