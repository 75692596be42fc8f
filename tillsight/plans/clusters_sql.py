"""Brute-force DuckDB SQL for nearest neighbours, silhouettes and assignment to stored centres.

These queries compare all pairs of rows, so they are only suitable for validating small tables.
"""

from tillsight.plans.customers_sql import CUSTOMER_FEATURES, REPURCHASE_TARGETS
from tillsight.plans.inputs_sql import (
    ASSIGNMENTS,
    CENTRES,
    SCALED_CUSTOMERS,
    distance,
    build_z_scores_sql,
)


def _centre_distances_sql(points_sql: str) -> str:
    return f"""
    SELECT customer_id, centre.centre_id, {distance("point", "centre")} AS distance
    FROM (SELECT *, unnest((SELECT list(c) FROM ({CENTRES}) c)) AS centre FROM ({points_sql})) point"""


def nearest_centres_sql(points_sql: str) -> str:
    """Build a query for each point's nearest stored centre and the distance to it."""
    return f"""
    FROM ({_centre_distances_sql(points_sql)})
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY round(distance, 9), centre_id) = 1
    """


NEIGHBOUR_GRAPH = f"""
    WITH points AS MATERIALIZED ({SCALED_CUSTOMERS}),
    chosen AS (
        SELECT a.customer_id, b.customer_id AS neighbour_id, {distance("a", "b")} AS distance
        FROM points a JOIN points b ON a.customer_id != b.customer_id
        QUALIFY row_number() OVER (PARTITION BY a.customer_id
                                   ORDER BY round(distance, 9), neighbour_id) <= 9)
    SELECT customer_id, neighbour_id, count(*) / 2 AS weight, min(distance) AS distance
    FROM (FROM chosen UNION ALL SELECT neighbour_id, customer_id, distance FROM chosen)
    GROUP BY customer_id, neighbour_id"""

SILHOUETTES = f"""
    WITH members AS MATERIALIZED (
        FROM ({SCALED_CUSTOMERS}) JOIN ({ASSIGNMENTS}) USING (customer_id)),
    means AS (
        SELECT x.scheme, x.customer_id, x.segment_id, y.segment_id AS other,
               avg({distance("x", "y")}) AS mean
        FROM members x JOIN members y ON x.scheme = y.scheme AND x.customer_id != y.customer_id
        GROUP BY ALL)
    SELECT scheme, customer_id, segment_id,
           min(mean) FILTER (other = segment_id) AS a, min(mean) FILTER (other != segment_id) AS b,
           if(a IS NULL OR greatest(a, b) = 0, 0, (b - a) / greatest(a, b)) AS silhouette
    FROM means GROUP BY scheme, customer_id, segment_id HAVING b IS NOT NULL"""

RANKED_SCHEMES = f"""
    SELECT *, row_number() OVER (ORDER BY silhouette DESC, scheme)::INTEGER AS silhouette_rank
    FROM (SELECT scheme, count(*) AS n_customers, count(DISTINCT segment_id)::INTEGER AS n_clusters,
                 round(avg(silhouette), 4) AS silhouette
          FROM ({SILHOUETTES}) GROUP BY scheme)"""

NEAREST_CENTRES = nearest_centres_sql(SCALED_CUSTOMERS)

MEMBERSHIPS = f"""
    WITH pulls AS (
        SELECT *, if(min(distance) OVER (PARTITION BY customer_id) = 0, (distance = 0)::DOUBLE,
                     1 / distance ** 2) AS pull
        FROM ({_centre_distances_sql(SCALED_CUSTOMERS)}))
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY round(membership, 9) DESC, centre_id) = 1 AS is_top
    FROM (SELECT customer_id, centre_id,
                 pull / sum(pull) OVER (PARTITION BY customer_id) AS membership
          FROM pulls)"""

MIGRATION = f"""
    WITH present AS MATERIALIZED ({CUSTOMER_FEATURES}),
    earlier AS MATERIALIZED (SELECT *, monetary_past AS monetary FROM ({REPURCHASE_TARGETS}))
    SELECT coalesce(was.centre_id, -1) AS from_centre, now.centre_id AS to_centre,
           count(*) AS n_customers,
           n_customers / sum(n_customers) OVER (PARTITION BY from_centre) AS from_share
    FROM ({nearest_centres_sql(build_z_scores_sql("FROM present", "FROM present"))}) now
    LEFT JOIN ({nearest_centres_sql(build_z_scores_sql("FROM earlier", "FROM present"))}) was USING (customer_id)
    GROUP BY from_centre, to_centre"""
