"""DuckDB reference queries for each streaming job's expected output once all input is processed."""

from tillsight.plans.clusters_sql import nearest_centres_sql
from tillsight.plans.customers_sql import (
    CUSTOMER_FEATURES,
    UPDATED_CUSTOMER_FEATURES,
    features,
)
from tillsight.plans.evaluation_sql import POOLED_METRICS
from tillsight.plans.inputs_sql import (
    CLEAN_FEED,
    CLEAN_LINES,
    in_every_scheme,
    build_z_scores_sql,
)
from tillsight.plans.lines_sql import LOADED_EXPORTS

LINE_COUNTS = f"""
    SELECT file_name, count(*) AS n_lines, n_lines - count(loaded.line_no) AS n_skipped,
           count(reject_reason) AS n_rejected, n_lines - n_skipped - n_rejected AS n_accepted
    FROM export_lines LEFT JOIN ({LOADED_EXPORTS}) loaded USING (file_name, line_no)
    GROUP BY file_name"""

FEED_CUSTOMER_FEATURES = features(
    f"SELECT *, quantity * price AS total_price FROM ({CLEAN_FEED})"
)

CURRENT_ASSIGNMENTS = f"""
    WITH exported AS MATERIALIZED ({CUSTOMER_FEATURES})
    FROM ({nearest_centres_sql(build_z_scores_sql(UPDATED_CUSTOMER_FEATURES, "FROM exported"))})
    WHERE EXISTS (FROM exported)"""

DAILY_SEGMENT_REVENUE = f"""
    SELECT invoice_ts::DATE AS invoice_day, scheme, segment_id, count(*) AS n_lines,
           count(DISTINCT customer_id) AS n_customers, sum(quantity * price) AS revenue
    FROM ({in_every_scheme(CLEAN_FEED)})
    GROUP BY ALL"""

REPURCHASE_LABELS = f"""
    WITH history AS ({CLEAN_LINES}),
    opening AS (SELECT max(invoice_ts) FROM history),
    in_window AS (
        FROM ({CLEAN_FEED})
        WHERE invoice_ts > (FROM opening) AND invoice_ts <= (FROM opening) + INTERVAL 720 HOURS)
    SELECT customer_id, (count(invoice_ts) > 0)::INTEGER AS will_return,
           min(invoice_ts) AS first_return_ts
    FROM (SELECT DISTINCT customer_id FROM history) LEFT JOIN in_window USING (customer_id)
    GROUP BY customer_id"""

CURRENT_METRICS = f"SELECT * EXCLUDE (n, roc_auc, n_scores) FROM ({POOLED_METRICS})"
