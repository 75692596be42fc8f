"""Exact k-nearest-neighbour search for low-dimensional data, within any number of groups at once.

1. Keep the first few duplicates of each point by key, using a window; no others can be neighbours.
2. Partition each group's space into regions with similar row counts, based on a sample.
3. Bound each query's search radius within its region, and replicate it to the regions in range.
4. Search each region for its local and replicated queries, then merge the results with a window.

Compute and shuffle scale with the number of rows, not pairs. Dense areas get more regions, and
duplicate points are salted to avoid skew, even if a third of all rows have the same coordinates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillsight.functions.seeded import random_fraction
from tillsight.operators.neighbours.regions import (
    SAMPLES_PER_REGION,
    Regions,
    RegionSearch,
)
from tillsight.runtime import task_count

SALTS = 256
MAX_REGION_ROWS = 16_384
# Caps the sample used to fit regions at about two million rows. Past this limit, regions grow.
MAX_REGIONS = 65_536


def nearest_neighbours(
    df: DataFrame,
    coordinates: Sequence[str],
    count: int,
    *,
    key: Sequence[str] = ("customer_id",),
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
    decimals: int = 9,
    reach: float = 1.0,
) -> DataFrame:
    """Add ``neighbours``: the ``count`` nearest other rows in the same group, nearest first.

    Args:
        df: Rows with finite coordinates and no nulls in ``key`` or ``by``. The input is scanned
            four times, so pass a materialised table.
        coordinates: Coordinate columns used to compute distances.
        count: Neighbours per row; a row gets fewer only if its group is too small.
        key: Integer columns that identify a row within its group. Ties are broken by smallest key.
        by: Grouping columns.
        carry: Extra columns to include for each neighbour, alongside its key and ``distance``.
        decimals: Distances that are equal when rounded to this many decimals are tied.
        reach: Fraction of the exact search radius within which a query is replicated to other
            regions. Values below 1 reduce shuffle but make the search approximate.
    """
    if count < 1 or not 0 < reach <= 1:
        raise ValueError("count must be at least 1, and reach above 0 and at most 1")
    n_rows = df.count()
    n_tasks = task_count(df.sparkSession, n_rows)
    hash_columns = {
        "_group": F.xxhash64(F.lit(0), *by),
        "_salt": F.pmod(F.hash(*key), F.lit(SALTS)),
    }
    salted_df = df.withColumns(hash_columns)

    # Median splits produce regions of 50-100% of this size, or about one region per task.
    region_size = max(
        min(1.5 * n_rows / n_tasks, MAX_REGION_ROWS), n_rows / MAX_REGIONS
    )
    is_sampled = (
        random_fraction(0, "regions", *by, *key) * region_size < SAMPLES_PER_REGION
    )
    sample = salted_df.filter(is_sampled).select("_group", *coordinates).toArrow()
    regions = Regions.fit(sample, coordinates)
    # Fetch one extra neighbour: duplicates share a result, which may include the row itself.
    search = RegionSearch(regions, coordinates, key, count + 1, decimals, reach)

    query_keys = [*by, *coordinates, "_salt"]
    rank = F.row_number().over(Window.partitionBy(*query_keys).orderBy(*key))
    candidates_df = (
        salted_df.withColumn("_rank", rank)
        .filter(F.col("_rank") <= search.count)
        .withColumns({"_member": F.struct(*key, *carry), "_asks": F.col("_rank") == 1})
        .select(*query_keys, "_group", "_member", "_asks")
    )
    results_df = _search_regions(candidates_df, search, query_keys, by, n_tasks)

    is_not_self = " OR ".join(f"found.`{name}` != `{name}`" for name in key)
    merged_sql = f"slice(sort_array(flatten(_answers)), 1, {search.count})"
    nearest_sql = f"if(size(_answers) = 1, _answers[0], {merged_sql})"
    neighbours_sql = f"slice(filter({nearest_sql}, found -> {is_not_self}), 1, {count})"
    return (
        salted_df.unionByName(results_df, allowMissingColumns=True)
        .withColumn(
            "_answers", F.collect_list("_found").over(Window.partitionBy(*query_keys))
        )
        .filter("_found IS NULL")
        .select(*df.columns, F.expr(neighbours_sql).alias("neighbours"))
    )


def neighbour_list(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Explode ``neighbours`` into one row per neighbour, numbered from 1."""
    return df.select(key, F.posexplode("neighbours")).selectExpr(
        key, "pos + 1 AS neighbour_no", f"col.`{key}` AS neighbour_id", "col.distance"
    )


def neighbour_graph(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Build a symmetric edge list from ``neighbours``, weighted 1 if mutual and 0.5 otherwise."""
    edges_sql = f"stack(2, `{key}`, neighbour_id, neighbour_id, `{key}`) AS (`{key}`, neighbour_id)"
    return (
        neighbour_list(df, key)
        .selectExpr(edges_sql, "distance")
        .groupBy(key, "neighbour_id")
        .agg((F.count("*") / 2).alias("weight"), F.min("distance").alias("distance"))
    )


def _search_regions(
    candidates_df: DataFrame,
    search: RegionSearch,
    query_keys: list[str],
    by: Sequence[str],
    n_tasks: int,
) -> DataFrame:
    """Return one row per query and region with matches, with the neighbours in ``_found``."""

    def group_by_region(df: DataFrame) -> GroupedData:
        # Assign regions round-robin to balance tasks; hashing so few regions would cause skew.
        task_id = F.pmod(
            F.col("_group") % n_tasks + F.col("_region"), F.lit(n_tasks)
        ).cast("int")
        partitioned_df = df.withColumn("_task", task_id).repartitionById(
            n_tasks, "_task"
        )
        return partitioned_df.groupBy("_task", *by, "_region")

    assigned_df = candidates_df.mapInArrow(
        search.place, candidates_df.selectExpr("*", "0L _region").schema
    )
    replicated_schema = assigned_df.selectExpr(
        "*", "0 _task", "0D _radius", "true _resides"
    ).schema
    replicated_df = group_by_region(assigned_df).applyInArrow(
        lambda table: search.add_visits(table), replicated_schema
    )
    found_sql = "array(struct(0D AS rounded, _member.*, 0D AS distance)) AS _found"
    result_schema = candidates_df.select(
        *query_keys, F.expr(found_sql)
    ).schema.toNullable()
    return group_by_region(replicated_df).applyInArrow(
        lambda table: search.answer(table, query_keys), result_schema
    )
