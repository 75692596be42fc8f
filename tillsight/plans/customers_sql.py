"""DuckDB SQL for customer features and repurchase labels."""

from tillsight.plans.inputs_sql import CLEAN_LINES, PRICED_LINES, build_priced_lines_sql
from tillsight.plans.lines_sql import MERGED_LINES


def features(
    priced_lines_sql: str, as_of: str = "max(last_ts) OVER () + INTERVAL 24 HOURS"
) -> str:
    """Build a query for each customer's first and last purchase timestamps and RFMT features."""
    return f"""
    SELECT *, if(frequency < 2, recency,
                 floor((epoch(last_ts) - epoch(first_ts)) / 86400) / (frequency - 1)) AS t
    FROM (SELECT customer_id, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
                 floor((epoch({as_of}) - epoch(last_ts)) / 86400)::INTEGER AS recency,
                 count(DISTINCT invoice) AS frequency, sum(total_price) AS monetary
          FROM ({priced_lines_sql}) GROUP BY customer_id)"""


def _labelled_examples_sql(features_sql: str) -> str:
    return f"""
    WITH lines AS ({PRICED_LINES}),
    cutoff AS (SELECT max(invoice_ts) - INTERVAL 720 HOURS FROM lines),
    observed AS (FROM lines WHERE invoice_ts < (FROM cutoff))
    SELECT customer_id, recency, frequency, monetary AS monetary_past, t,
           (customer_id IN (SELECT customer_id FROM lines WHERE invoice_ts >= (FROM cutoff)))::INT
               AS will_return
    FROM ({features_sql})"""


CUSTOMER_FEATURES = (
    f"SELECT * EXCLUDE (first_ts, last_ts) FROM ({features(PRICED_LINES)})"
)

REPURCHASE_TARGETS = _labelled_examples_sql(features("FROM observed"))

REPURCHASE_TARGETS_AT_CUTOFF = f"""
    SELECT * EXCLUDE t FROM ({_labelled_examples_sql(features("FROM observed", as_of="(FROM cutoff)"))})"""

PERIODS = f"""
    SELECT if(invoice_ts < cutoff_ts, 'observation', 'forecast') AS period_name, cutoff_ts,
           count(*) AS n_lines, count(DISTINCT invoice) AS n_invoices,
           count(DISTINCT customer_id) AS n_customers,
           min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
    FROM (SELECT *, max(invoice_ts) OVER () - INTERVAL 720 HOURS AS cutoff_ts FROM ({CLEAN_LINES}))
    GROUP BY ALL"""

CLASS_BALANCE = f"""
    WITH dated AS (
        SELECT *, invoice_ts >= max(invoice_ts) OVER () - to_days(window_days) AS in_window
        FROM (SELECT *, unnest([30, 60, 90, 180]) AS window_days FROM ({CLEAN_LINES}))),
    observed AS (
        SELECT window_days, customer_id, bool_or(in_window)::INTEGER AS will_return
        FROM dated GROUP BY ALL HAVING NOT bool_and(in_window)),
    classes AS (
        SELECT *, unnest([0, 1]) AS will_return FROM unnest([30, 60, 90, 180]) w(window_days))
    SELECT window_days, will_return, count(customer_id) AS n_customers,
           n_customers / nullif(sum(n_customers) OVER (PARTITION BY window_days), 0) AS class_share
    FROM classes LEFT JOIN observed USING (window_days, will_return)
    GROUP BY window_days, will_return"""

UPDATED_CUSTOMER_FEATURES = f"""
    WITH merged AS ({build_priced_lines_sql(MERGED_LINES, fitted_on=CLEAN_LINES)}),
    changes AS (
        SELECT customer_id,
               CASE WHEN bool_and(origin = 'feed') THEN 'inserted'
                    WHEN bool_or(origin = 'feed') THEN 'updated' ELSE 'aged' END AS change_type
        FROM merged GROUP BY customer_id)
    SELECT * EXCLUDE (first_ts, last_ts)
    FROM ({features("FROM merged")}) JOIN changes USING (customer_id)"""
