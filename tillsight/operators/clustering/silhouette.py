"""Silhouette scores based on Euclidean (not squared Euclidean) distance.

The exact and approximate methods both take *members*: rows of ``scheme``, ``customer_id``,
``segment_id`` and coordinates. Schemes with fewer than two segments have no silhouette and produce
no rows.

The exact score needs all pairwise distances, so its compute cost is quadratic. The work is split
into bounded-size tiles that emit sums rather than pairs, so disk usage is linear in the number of
points. The approximation runs the same tiles on a grid aggregate of all points, refining the grid
until the error bound is within tolerance.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from tillsight.functions.ranking import rank_descending
from tillsight.operators.clustering.tiles import (
    BLOCK_SCHEMA,
    ITEM_COLUMNS,
    MEANS_SCHEMA,
    SUMS_SCHEMA,
    TOTALS_SCHEMA,
    item_means,
    item_totals,
    pack_block,
    tile_sums,
)
from tillsight.operators.lookups import join_lookup
from tillsight.operators.segments import SEGMENT_KEY
from tillsight.runtime import checkpoint_dataframe, materialize_parquet

MIN_BLOCK_ROWS = 8_192
MAX_BLOCK_ROWS = 131_072
TILES_PER_CORE = 4
MAX_TASKS = 100_000
# A block stores one sum per (item, segment) pair.
MAX_BLOCK_SUMS = 2**21
# An item's sums are shuffled once per sweep and shared tile, regardless of the block count.
SWEEPS_PER_BLOCK = 8
SHARED_TILES = 8

# Grid spacing, in units of a segment's RMS radius: ``growth`` times CORE_RADIUS near the centroid,
# and ``growth`` times the distance from the centroid farther out.
CORE_RADIUS = 0.4
INITIAL_GRID_GROWTH = 0.1
SEGMENT_TOLERANCE = 0.03
SCHEME_TOLERANCE = 0.009


def exact_silhouettes(members: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each member's silhouette and mean distances to its own and nearest other segment."""
    items = members.selectExpr(
        *SEGMENT_KEY, "customer_id item", "1L weight", "0D blur", *columns
    )
    sums = _distance_sums(materialize_parquet(items, "members"), columns)
    means = sums.applyInArrow(item_means, MEANS_SCHEMA)
    silhouette = _silhouette(F.col("a"), F.col("b")).alias("silhouette")
    means = means.dropna(subset="b").withColumnRenamed("item", "customer_id")
    return means.select("scheme", "customer_id", "segment_id", "a", "b", silhouette)


def estimated_silhouettes(members: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each segment's size and estimated mean silhouette, along with its scheme's mean.

    ``segment_error`` and ``scheme_error`` bound the absolute error of the estimates. They are at
    most 0.03 and 0.009: a scheme that exceeds either tolerance is recomputed on a finer grid.
    """
    members = members.select(*SEGMENT_KEY, "customer_id", *columns)
    segment_stats = members.groupBy(*SEGMENT_KEY).agg(
        F.array(*map(F.avg, columns)).alias("middle"),
        (CORE_RADIUS * F.sqrt(_total_variance(columns))).alias("core"),
    )
    members = join_lookup(members, segment_stats, SEGMENT_KEY, ["customer_id"])
    growth = INITIAL_GRID_GROWTH
    error_ratio = F.greatest(
        F.max("segment_error").over(Window.partitionBy("scheme")) / SEGMENT_TOLERANCE,
        F.col("scheme_error") / SCHEME_TOLERANCE,
    )
    converged = []
    while True:
        means = _estimate_means_with_bounds(
            checkpoint_dataframe(_aggregate_grid_cells(members, columns, growth)),
            columns,
        )
        means = checkpoint_dataframe(means.withColumn("excess", error_ratio))
        converged.append(means.where("excess <= 1").drop("excess"))
        max_error_ratio = means.agg(F.max("excess")).first()[0] or 0
        if max_error_ratio <= 1:
            return reduce(DataFrame.union, converged)
        # The error bound is quadratic in the grid spacing.
        growth /= 2 ** math.ceil(math.log2(max_error_ratio) / 2)
        scheme_errors = means.select("scheme", "excess").distinct()
        members = join_lookup(members, scheme_errors, ["scheme"], ["customer_id"])
        members = members.where("excess > 1").drop("excess")


def segment_means(silhouettes: DataFrame) -> DataFrame:
    """Aggregate exact scores into each segment's size and mean silhouette."""
    return silhouettes.groupBy(*SEGMENT_KEY).agg(
        F.count("*").alias("n_customers"),
        F.avg("silhouette").alias("segment_silhouette"),
    )


def rank_schemes(segments: DataFrame) -> DataFrame:
    """Rank schemes by the size-weighted mean of their segment silhouettes, to four decimals."""
    schemes = segments.groupBy("scheme").agg(
        F.expr("sum(n_customers) AS n_customers"),
        F.expr("int(count(*)) AS n_clusters"),
        F.expr(
            "round(sum(n_customers * segment_silhouette) / sum(n_customers), 4) AS silhouette"
        ),
    )
    return schemes.withColumn(
        "silhouette_rank", rank_descending("silhouette", ["scheme"])
    )


def _silhouette(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))


def _total_variance(columns: Sequence[str]) -> Column:
    return sum(map(F.var_pop, columns))


def _aggregate_grid_cells(
    members: DataFrame, columns: Sequence[str], growth: float
) -> DataFrame:
    """Compute the point count, centroid, variance and extent per segment and grid cell."""
    cell_indices = [
        F.rint(F.asinh(F.try_divide(F.col(name) - F.col("middle")[i], "core")) / growth)
        for i, name in enumerate(columns)
    ]
    return members.groupBy(*SEGMENT_KEY, F.array(*cell_indices).alias("cell")).agg(
        F.min("customer_id").alias("item"),
        F.count("*").alias("weight"),
        _total_variance(columns).alias("variance"),
        F.sqrt(sum((F.max(name) - F.min(name)) ** 2 for name in columns)).alias(
            "extent"
        ),
        # Clamp the mean so that rounding error cannot shift the centroid of identical points.
        *(F.least(F.greatest(F.avg(c), F.min(c)), F.max(c)).alias(c) for c in columns),
    )


def _estimate_means_with_bounds(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate mean silhouettes and their error bounds from grid cells.

    The silhouette is smooth in ``a`` and ``b``, which change by about as much as the point moves.
    Its mean over a cell therefore differs from its value at their means only by a variance term.
    """
    a, b, slope, extent = map(F.col, ("a", "b", "slope", "extent"))
    scale = F.greatest(a["low"] - slope * extent, b["low"] - extent, F.lit(1e-100))
    curvature_error = (1 + slope) * slope * F.col("variance") / scale**2
    scores = {
        "low": F.greatest(
            _silhouette(a["high"], b["low"]) - curvature_error, F.lit(-1.0)
        ),
        "likely": _silhouette(a["likely"], b["likely"]),
        "high": F.least(_silhouette(a["low"], b["high"]) + curvature_error, F.lit(1.0)),
    }
    sums = (
        F.sum(F.col("weight") * score).alias(name) for name, score in scores.items()
    )
    segments = _cell_distances(cells, columns).groupBy(*SEGMENT_KEY)
    segments = segments.agg(F.sum("weight").alias("n_customers"), *sums)

    def estimate(level: str, total: Callable[[str], Column]) -> list[Column]:
        low, likely, high = (total(name) / total("n_customers") for name in scores)
        error = F.greatest(likely - low, high - likely)
        return [likely.alias(f"{level}_silhouette"), error.alias(f"{level}_error")]

    scheme_cols = estimate(
        "scheme", lambda name: F.sum(name).over(Window.partitionBy("scheme"))
    )
    return segments.select(
        *SEGMENT_KEY, "n_customers", *estimate("segment", F.col), *scheme_cols
    )


def _cell_distances(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each cell's mean ``a`` and ``b`` (``likely``), with ``low`` and ``high`` bounds.

    The mean distance between two cells is at least their centroid distance, and at most the square
    root of that distance squared plus both variances. Both bounds are summed in one pass by
    treating them as separate schemes.
    """
    bounds = "stack(2, concat('-', scheme), 0D, concat('+', scheme), variance) AS (scheme, blur)"
    sums = _distance_sums(
        cells.selectExpr("* EXCEPT (scheme)", bounds), columns, apart=["scheme"]
    )
    sums = sums.applyInArrow(item_totals, TOTALS_SCHEMA)
    is_own = F.col("other_segment") == F.col("segment_id")
    mean = F.try_divide("total", F.col("n") - is_own.cast("int"))
    low = F.col("low")
    high = F.col("high")
    variance = F.col("variance")
    # Only variance orthogonal to the line between two cells increases their mean distance.
    likely = high - (high - low) / len(columns)
    nearest = F.min(F.when(~is_own, F.struct(high, low, "other_segment")))
    # A segment that is not the nearest on average may still be nearest to some points in the cell.
    gap = low - F.col("nearest.high")
    is_alternative = ~is_own & (
        F.col("other_segment") != F.col("nearest.other_segment")
    )
    slack = F.sum(
        F.when(is_alternative, (F.sqrt(gap**2 + 4 * variance) - gap) / 2).otherwise(0)
    )
    b = F.struct(
        F.greatest(F.min("nearest.low") - slack, F.lit(0.0)).alias("low"),
        F.min(F.when(~is_own, likely)).alias("likely"),
        F.min("nearest.high").alias("high"),
    )
    estimates = {"low": low, "likely": likely, "high": high}
    a = F.struct(
        *(F.min(F.when(is_own, value)).alias(name) for name, value in estimates.items())
    )
    slope = F.coalesce(
        F.max(F.when(is_own, F.try_divide("n", F.col("n") - 1))), F.lit(1.0)
    )
    return (
        sums.groupBy(
            F.substr("scheme", F.lit(2)).alias("scheme"),
            *ITEM_COLUMNS[1:],
            "other_segment",
            "n",
        )
        .agg(F.min(mean).alias("low"), F.max(mean).alias("high"))
        .join(cells.select(*ITEM_COLUMNS, "variance", "extent"), ITEM_COLUMNS)
        .withColumn("nearest", nearest.over(Window.partitionBy(*ITEM_COLUMNS)))
        .dropna(subset="nearest")
        .groupBy(*ITEM_COLUMNS, "variance", "extent")
        .agg(a.alias("a"), b.alias("b"), slope.alias("slope"))
    )


def _distance_sums(
    items: DataFrame, columns: Sequence[str], apart: Sequence[str] = ()
) -> PandasCogroupedOps:
    """Cogroup items with their partial distance sums to each segment, by block and scheme.

    An item represents ``weight`` points, and its ``blur`` is added to its squared distances.
    Items are hash-partitioned into blocks, which are checkpointed once. An item's distances are
    reused across schemes unless the ``apart`` columns separate them. ``items`` is scanned three
    times, so pass a materialised DataFrame.
    """
    items = items.withColumns(
        {name: F.col(name).cast("bigint") for name in ITEM_COLUMNS[1:]}
    )
    space = F.xxhash64(F.lit(0), *apart).alias("space")
    items = items.select(*ITEM_COLUMNS, *columns, "blur", space)
    n_blocks = _block_count(items)
    items = items.withColumn(
        "block", F.pmod(F.xxhash64("item"), F.lit(n_blocks)).cast("int")
    )
    n_partitions = min(n_blocks, MAX_TASKS)

    def group_blocks(df: DataFrame) -> GroupedData:
        return df.repartition(n_partitions, "block", "scheme").groupBy(
            "block", "scheme"
        )

    blocks = items.repartitionById(n_partitions, "block").groupBy("block", "space")
    blocks = blocks.applyInArrow(lambda rows: pack_block(rows, columns), BLOCK_SCHEMA)
    tiles = _build_tiles(checkpoint_dataframe(blocks), n_blocks)
    sums = tiles.mapInArrow(lambda batches: tile_sums(batches, columns), SUMS_SCHEMA)
    return group_blocks(items.select("block", *ITEM_COLUMNS)).cogroup(
        group_blocks(sums)
    )


def _block_count(items: DataFrame) -> int:
    """Choose a block count that bounds tile size, uses all cores and is odd for even pairing."""
    sizes = items.groupBy("space").agg(
        F.approx_count_distinct("item", 0.03).alias("n_items"),
        F.approx_count_distinct(F.xxhash64(*SEGMENT_KEY)).alias("n_segments"),
    )
    max_sizes = sizes.selectExpr("max(n_items)", "max(n_items * n_segments)").first()
    n_items, n_sums = (size or 0 for size in max_sizes)
    n_cores = items.sparkSession.sparkContext.defaultParallelism
    min_blocks = min(math.isqrt(2 * TILES_PER_CORE * n_cores), n_items / MIN_BLOCK_ROWS)
    return (
        math.ceil(max(min_blocks, n_items / MAX_BLOCK_ROWS, n_sums / MAX_BLOCK_SUMS))
        | 1
    )


def _build_tiles(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Pair checkpointed blocks into tiles; each task reads one partner partition without a shuffle.

    Blocks are arranged in a ring. Tiles that pair a block with the next few compute sums for both
    sides. More distant blocks each compute their own sums, trading extra compute for less disk use.
    """
    n_shared = min(SHARED_TILES, n_blocks // 2)
    partners = blocks.coalesce(SWEEPS_PER_BLOCK).toDF(
        "space", "partner", "partner_items"
    )
    offset = F.pmod(F.col("partner") - F.col("block"), F.lit(n_blocks))
    tiles = partners.join(blocks.hint("shuffle_replicate_nl"), "space")
    return tiles.where(offset < n_blocks - n_shared).withColumn(
        "is_shared", offset.between(1, n_shared)
    )
