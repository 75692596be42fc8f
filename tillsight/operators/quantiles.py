"""Exact percentiles without a global sort or collecting a column into a single task.

Spark's ``percentile`` keeps every distinct value in one aggregation buffer. This module instead
locates each target rank in a histogram with logarithmic buckets, then subdivides only the matching
buckets until the value is resolved. Each pass is a scan with a map-side aggregate whose size is
independent of the row count. Prices and counts need one or two passes; the maximum is five.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numeric import all_finite, double_sql, log_bucket

BUCKETS_PER_LOG_UNIT = 64
SUBDIVISIONS = 4096


@dataclass(frozen=True)
class OrderStatistics:
    """Selected order statistics of a column with ``n`` values, keyed by zero-based rank."""

    n: int = 0
    values: dict[int, float] = field(default_factory=dict)

    def ranks(self, probability: float) -> tuple[int, int]:
        """Return the lower and upper ranks that bracket a percentile."""
        position = probability * (self.n - 1)
        return math.floor(position), math.ceil(position)

    def percentile(self, probability: float) -> float:
        """Return the percentile by linear interpolation at position ``probability * (n - 1)``."""
        if self.n == 0:
            return math.nan
        lower, upper = self.ranks(probability)
        fraction = probability * (self.n - 1) - lower
        return self.values[lower] + fraction * (self.values[upper] - self.values[lower])

    def clamped(self, low: float, high: float) -> "OrderStatistics":
        """Return the clamped column's statistics. Order is preserved, so no rescan is needed."""
        values = {
            rank: min(max(value, low), high) for rank, value in self.values.items()
        }
        return OrderStatistics(self.n, values)


class _Bucket(NamedTuple):
    least: float
    greatest: float
    size: int


class _Range(NamedTuple):
    """A bucket to subdivide, with the rank of its minimum value."""

    column: str
    bucket: _Bucket
    first_rank: int


def order_statistics(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, OrderStatistics]:
    """Compute each column's order statistics for the given percentiles, over finite values only."""
    coarse_keys = log_bucket("value", BUCKETS_PER_LOG_UNIT)
    histograms = _histograms(df, [f"double(`{name}`)" for name in columns], coarse_keys)

    stats: dict[str, OrderStatistics] = {}
    searches = []
    for name, buckets in zip(columns, histograms):
        stats[name] = OrderStatistics(sum(bucket.size for bucket in buckets))
        ranks = (
            {rank for p in probabilities for rank in stats[name].ranks(p)}
            if buckets
            else ()
        )
        searches.append((name, buckets, 0, ranks))

    while True:
        pending: dict[_Range, list[int]] = defaultdict(list)
        for name, buckets, first_rank, ranks in searches:
            offsets = list(
                accumulate((bucket.size for bucket in buckets), initial=first_rank)
            )
            for rank in ranks:
                i = bisect_right(offsets, rank) - 1
                if rank == offsets[i] or buckets[i].least == buckets[i].greatest:
                    stats[name].values[rank] = buckets[i].least
                elif rank == offsets[i + 1] - 1:
                    stats[name].values[rank] = buckets[i].greatest
                else:
                    pending[_Range(name, buckets[i], offsets[i])].append(rank)
        if not pending:
            return stats
        searches = [
            (span.column, buckets, span.first_rank, pending[span])
            for span, buckets in zip(pending, _subdivide(df, list(pending)))
        ]


def _subdivide(df: DataFrame, ranges: Sequence[_Range]) -> list[list[_Bucket]]:
    lows = [double_sql(span.bucket.least) for span in ranges]
    highs = [double_sql(span.bucket.greatest) for span in ranges]
    value_exprs = [
        f"if(`{span.column}` BETWEEN {low} AND {high}, double(`{span.column}`), NULL)"
        for span, low, high in zip(ranges, lows, highs)
    ]
    low, high = (f"array({', '.join(bounds)})[series]" for bounds in (lows, highs))
    bucket_sql = f"floor((value - {low}) / ({high} - {low}) * {SUBDIVISIONS})"
    return _histograms(df, value_exprs, [F.expr(bucket_sql)])


def _histograms(
    df: DataFrame, value_exprs: Sequence[str], bucket_keys: Sequence[Column]
) -> list[list[_Bucket]]:
    """Compute the sorted, non-empty buckets for each value expression in a single scan."""
    rows = (
        df.selectExpr(f"posexplode(array({', '.join(value_exprs)})) AS (series, value)")
        .filter(all_finite(["value"]))
        .groupBy("series", *bucket_keys)
        .agg(F.min("value"), F.max("value"), F.count("*"))
        .collect()
    )
    histograms: list[list[_Bucket]] = [[] for _ in value_exprs]
    for series, *_, min_value, max_value, size in rows:
        histograms[series].append(_Bucket(min_value, max_value, size))
    return [sorted(buckets) for buckets in histograms]
