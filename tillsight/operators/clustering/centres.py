"""Segment assignment from stored centres, without fitting a model."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.distances import (
    distances_to,
    to_billionths,
    array_argmax,
    array_argmin,
)
from tillsight.functions.numeric import all_finite
from tillsight.operators.clustering.fuzzy import with_memberships
from tillsight.operators.lookups import shuffle_join
from tillsight.runtime import collect_bounded, create_small_dataframe

MAX_CENTRES = 1000
NO_CENTRE = -1


@dataclass(frozen=True)
class Centres:
    """Cluster centres, sorted by id so that ties resolve to the smallest id."""

    ids: list[int]
    coordinates: np.ndarray
    columns: list[str]

    @classmethod
    def from_frame(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Load ``centre_id`` and coordinates, skipping rows with any non-finite coordinate."""
        valid_df = df.filter(all_finite(columns)).select("centre_id", *columns)
        rows = sorted(collect_bounded(valid_df, MAX_CENTRES, "segment centres"))
        coordinates = np.array([row[1:] for row in rows], float).reshape(
            -1, len(columns)
        )
        return cls([row[0] for row in rows], coordinates, list(columns))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the centres as a DataFrame that ``from_frame`` can load."""
        schema = ", ".join(
            ["centre_id bigint", *(f"`{name}` double" for name in self.columns)]
        )
        return create_small_dataframe(spark, zip(self.ids, *self.coordinates.T), schema)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the nearest ``centre_id`` and its ``distance``. Empty if there are no centres."""
        return (
            points.filter(F.lit(bool(self.ids)))
            .withColumn("_distances", distances_to(self.coordinates, self.columns))
            .withColumn(
                "_nearest", array_argmin(to_billionths("_distances", len(self.ids)))
            )
            .withColumn("centre_id", self._id_at("_nearest"))
            .withColumn("distance", F.get("_distances", "_nearest"))
            .drop("_distances", "_nearest")
        )

    def memberships(self, points: DataFrame) -> DataFrame:
        """Return one row per point and centre with its fuzzy ``membership`` and ``is_top`` flag."""
        return (
            with_memberships(
                points.filter(F.lit(bool(self.ids))), self.coordinates, self.columns
            )
            .withColumn("top", array_argmax(to_billionths("membership", len(self.ids))))
            .select("customer_id", "top", F.posexplode_outer("membership"))
            .withColumn("centre_id", self._id_at("pos"))
            .selectExpr(
                "customer_id", "centre_id", "col AS membership", "pos = top AS is_top"
            )
        )

    def migration(self, previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
        """Count customer transitions between centres. New customers have ``from_centre`` -1."""
        from_df = self.assign(previous_df).selectExpr(
            "customer_id", "centre_id AS from_centre"
        )
        to_df = self.assign(current_df).selectExpr(
            "customer_id", "centre_id AS to_centre"
        )
        joined_df = shuffle_join(
            to_df, from_df, "customer_id", current_df.count(), "left"
        )
        transitions_df = joined_df.fillna({"from_centre": NO_CENTRE})
        counts_df = transitions_df.groupBy("from_centre", "to_centre").agg(
            F.count("*").alias("n_customers")
        )
        from_total = F.sum("n_customers").over(Window.partitionBy("from_centre"))
        return counts_df.withColumn("from_share", F.col("n_customers") / from_total)

    def _id_at(self, index_col: str) -> Column:
        return F.get(F.lit(self.ids).cast("array<bigint>"), index_col)
