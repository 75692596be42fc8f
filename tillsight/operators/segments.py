"""Join customers to their segment assignments.

*Assignments* are rows of ``customer_id``, ``scheme`` and ``segment_id``. They may contain
duplicates, and a null segment means that the customer is unassigned in that scheme.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.runtime import collect_bounded, materialize_parquet

SEGMENT_KEY = ("scheme", "segment_id")
UNASSIGNED = -1
MAX_SCHEMES = 10_000


def get_distinct_assignments(assignments: DataFrame) -> DataFrame:
    """Return deduplicated assignments, excluding null segments."""
    return (
        assignments.filter("segment_id IS NOT NULL")
        .select("customer_id", *SEGMENT_KEY)
        .distinct()
    )


def members(customers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per customer and scheme in which they have a segment."""
    return customers.join(get_distinct_assignments(assignments), "customer_id")


class SegmentLookup:
    """A lookup of each customer's segment by scheme, materialized once for reuse across joins."""

    def __init__(self, assignments: DataFrame) -> None:
        schemes = collect_bounded(
            assignments.select("scheme").distinct(), MAX_SCHEMES, "schemes"
        )
        self._schemes = sorted(row.scheme for row in schemes)
        segment_map = F.map_from_entries(F.collect_set(F.struct(*SEGMENT_KEY))).alias(
            "_segments"
        )
        lookup = (
            assignments.filter("segment_id IS NOT NULL")
            .groupBy("customer_id")
            .agg(segment_map)
        )
        self._known = materialize_parquet(lookup, "segment-directory")

    def in_every_scheme(self, customers: DataFrame) -> DataFrame:
        """Return one row per customer and scheme, with segment -1 for unassigned customers."""
        segment_id = F.coalesce(
            F.try_element_at("_segments", F.col("scheme")), F.lit(UNASSIGNED)
        )
        return (
            customers.join(self._known, "customer_id", "left")
            .withColumn("scheme", F.explode(F.lit(self._schemes).cast("array<string>")))
            .withColumn("segment_id", segment_id)
            .drop("_segments")
        )


def in_every_scheme(customers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Look up each customer's segment in every scheme with a single-use ``SegmentLookup``."""
    return SegmentLookup(assignments).in_every_scheme(customers)


def with_segment_columns(
    customers: DataFrame, assignments: DataFrame, schemes: Sequence[str]
) -> DataFrame:
    """Add a ``<scheme>_segment`` column per scheme, null for unassigned customers."""
    columns = [
        F.max(F.when(F.col("scheme") == name, F.col("segment_id"))).alias(
            f"{name}_segment"
        )
        for name in schemes
    ]
    filtered = assignments.filter(F.col("scheme").isin(list(schemes)))
    return customers.join(
        filtered.groupBy("customer_id").agg(*columns), "customer_id", "left"
    )
