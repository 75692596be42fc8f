"""DuckDB SQL equivalents of the segment profiling jobs."""

from tillsight.plans.inputs_sql import (
    ASSIGNMENTS,
    CAPPED_CUSTOMERS,
    PRICED_LINES,
    in_every_scheme,
)

SEGMENT_SIZES = f"""
    SELECT scheme, segment_id, count(*) AS n_customers,
           100 * n_customers / sum(n_customers) OVER (PARTITION BY scheme) AS pct
    FROM ({ASSIGNMENTS}) GROUP BY scheme, segment_id"""

CENTROIDS = f"""
    WITH customers AS ({CAPPED_CUSTOMERS})
    SELECT scheme, segment_id, avg(recency) AS recency, avg(frequency) AS frequency,
           avg(monetary) AS monetary, avg(t) AS t, count(*) AS n,
           100 * n / (SELECT count(*) FROM customers) AS pct_total,
           100 * avg(will_return) FILTER (will_return IN (0, 1)) AS return_rate
    FROM customers JOIN ({ASSIGNMENTS}) USING (customer_id)
    GROUP BY scheme, segment_id"""

HEATMAP = f"""
    SELECT scheme, segment_id, feature, mean_value,
           if(max(mean_value) OVER w - min(mean_value) OVER w < 1e-9, NULL,
              (mean_value - min(mean_value) OVER w)
              / (max(mean_value) OVER w - min(mean_value) OVER w)) AS normalised
    FROM ({CENTROIDS}) UNPIVOT (mean_value FOR feature IN (recency, frequency, monetary, t))
    WINDOW w AS (PARTITION BY scheme, feature)"""

RETURN_RATES = f"""
    WITH labelled AS (FROM customer_features WHERE will_return IN (0, 1))
    SELECT scheme, segment_id,
           if(segment_id = -1, 'No Cluster', coalesce(any_value(segment_name), segment_id::VARCHAR))
               AS segment_name,
           count(*) AS n, sum(will_return)::BIGINT AS n_returned,
           100 * n_returned / n AS return_rate,
           CASE WHEN return_rate >= 50 THEN 'high' WHEN return_rate >= 20 THEN 'medium'
                ELSE 'low' END AS band,
           (SELECT 100 * avg(will_return) FROM labelled) AS overall_rate
    FROM ({in_every_scheme("FROM labelled")}) LEFT JOIN segment_names USING (scheme, segment_id)
    GROUP BY scheme, segment_id"""

SEGMENTS_BY_RETURN_RATE = f"""
    SELECT scheme, segment_id,
           'C' || segment_id || ': ' || coalesce(segment_name, segment_id::VARCHAR) AS caption,
           n, 100 * n / sum(n) OVER (PARTITION BY scheme) AS pct, return_rate,
           row_number() OVER (PARTITION BY scheme
                              ORDER BY round(return_rate, 9) DESC NULLS LAST, segment_id)::INTEGER
               AS rate_rank
    FROM ({CENTROIDS}) LEFT JOIN segment_names USING (scheme, segment_id)"""

SEGMENT_REVENUE = f"""
    WITH totals AS (
        SELECT scheme, segment_id, count(DISTINCT customer_id) AS n_customers,
               sum(total_price) AS revenue,
               round(100 * revenue / sum(revenue) OVER (PARTITION BY scheme), 1) AS revenue_pct
        FROM ({PRICED_LINES}) JOIN ({ASSIGNMENTS}) USING (customer_id)
        GROUP BY scheme, segment_id)
    SELECT totals.*, (row_number() OVER shown)::INTEGER AS order_no,
           sum(revenue_pct) OVER shown AS cumulative_pct
    FROM totals LEFT JOIN segment_names USING (scheme, segment_id)
    WINDOW shown AS (PARTITION BY scheme ORDER BY display_order NULLS LAST, segment_id)"""
