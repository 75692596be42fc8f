"""DuckDB SQL equivalents of the invoice line jobs."""

from tillsight.plans.inputs_sql import (
    CLEAN_FEED,
    CLEAN_LINES,
    LINE_COLUMNS,
    PRICED_LINES,
    clean,
    limits,
)

_FIELD_PATTERN = """("(?:[^"]|"")*"|[^";][^;]*|)"""

LOADED_EXPORTS = rf"""
    WITH split AS (
        SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS text,
               '^{";".join([_FIELD_PATTERN] * 8)}$' AS layout,
               [{", ".join(f"regexp_extract(text, layout, {i})" for i in range(1, 9))}] AS quoted,
               [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '') FOR x IN quoted] AS f
        FROM export_lines
        WHERE line_no != 1 AND text != ''),
    checked AS (
        SELECT file_name, line_no,
               CASE WHEN NOT regexp_matches(text, layout) THEN 'layout'
                    WHEN NOT regexp_full_match(f[4], '-?\d+')
                      OR (f[4] IS NOT NULL AND try_cast(f[4] AS INTEGER) IS NULL) THEN 'quantity'
                    WHEN NOT regexp_full_match(f[6], '-?\d+(\.\d+)?') THEN 'price'
                    WHEN NOT regexp_full_match(f[7], '\d{{1,18}}(\.0)?') THEN 'customer_id'
               END AS reject_reason,
               if(reject_reason IS NULL, f, NULL) AS kept
        FROM split)
    SELECT file_name, line_no, kept[1] AS invoice, kept[2] AS stock_code, kept[3] AS description,
           kept[4]::INTEGER AS quantity, kept[5] AS invoice_date, kept[6]::DOUBLE AS price,
           regexp_replace(kept[7], '\.0$', '')::BIGINT AS customer_id, kept[8] AS country,
           reject_reason
    FROM checked"""

_HOUR_MINUTE_PATTERN = r"([01]?\d|2[0-3]):[0-5]\d"

EXPORTS_BY_HEADER = rf"""
    WITH split AS (
        SELECT file_name, line_no,
               regexp_replace(line_text, if(line_no = 1, '^\x{{FEFF}}|\r$', '\r$'), '', 'g')
                   AS text,
               if(regexp_full_match(text || ';', '({_FIELD_PATTERN};)+'),
                  regexp_extract_all(text || ';', '{_FIELD_PATTERN};', 1), NULL) AS quoted,
               [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '') FOR x IN quoted] AS cells
        FROM export_lines),
    named AS (
        SELECT file_name, line.line_no, len(line.cells) = len(header.cells) AS is_complete,
               list_has_all(header.cells, ['Invoice', 'StockCode', 'Quantity', 'InvoiceDate',
                                           'Price', 'Customer ID']) AS has_header,
               [line.cells[list_position(header.cells, heading)]
                FOR heading IN ['Invoice', 'StockCode', 'Description', 'Quantity', 'InvoiceDate',
                                'Price', 'Customer ID', 'Country']] AS f
        FROM split AS line LEFT JOIN (FROM split WHERE line_no = 1) AS header USING (file_name)
        WHERE line.line_no != 1 AND line.text != ''),
    checked AS (
        SELECT file_name, line_no,
               CASE WHEN regexp_full_match(f[5], '\d\d?\.\d\d?\.\d{{4}} {_HOUR_MINUTE_PATTERN}')
                    THEN try_strptime(f[5], '%d.%m.%Y %H:%M')
                    WHEN regexp_full_match(f[5], '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){{2}}')
                    THEN try_strptime(f[5], '%Y-%m-%d %H:%M:%S') END AS moment,
               CASE WHEN has_header IS NOT TRUE THEN 'header'
                    WHEN is_complete IS NOT TRUE THEN 'layout'
                    WHEN NOT regexp_full_match(f[4], '-?\d+')
                      OR (f[4] IS NOT NULL AND try_cast(f[4] AS INTEGER) IS NULL) THEN 'quantity'
                    WHEN NOT regexp_full_match(f[6], '-?\d+(\.\d+)?') THEN 'price'
                    WHEN NOT regexp_full_match(f[7], '\d{{1,18}}(\.0)?') THEN 'customer_id'
                    WHEN f[5] IS NOT NULL AND (year(moment) > 0) IS NOT TRUE THEN 'date'
               END AS reject_reason,
               if(reject_reason IS NULL, f, NULL) AS kept
        FROM named)
    SELECT file_name, line_no, kept[1] AS invoice, kept[2] AS stock_code, kept[3] AS description,
           kept[4]::INTEGER AS quantity, if(reject_reason IS NULL, moment, NULL) AS invoice_ts,
           kept[6]::DOUBLE AS price, regexp_replace(kept[7], '\.0$', '')::BIGINT AS customer_id,
           kept[8] AS country, reject_reason
    FROM checked"""

CLEAN_EXPORTS = clean(f"FROM ({LOADED_EXPORTS}) WHERE reject_reason IS NULL")

MISSING_VALUES = f"""
    WITH staged AS (
        SELECT 'raw' AS stage, * FROM invoice_lines
        UNION ALL SELECT 'with_customer', * FROM invoice_lines WHERE customer_id IS NOT NULL),
    counts AS (
        SELECT stage, count(*) AS n_rows, count(*) - count(COLUMNS(* EXCLUDE stage)) AS "\\0"
        FROM (SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM staged)
        GROUP BY stage)
    SELECT stage, column_name, n_missing, n_rows,
           row_number() OVER (PARTITION BY stage ORDER BY n_missing DESC, column_name)::INTEGER
               AS missing_rank
    FROM counts UNPIVOT (n_missing FOR column_name IN ({LINE_COLUMNS}))
    WHERE n_missing > 0"""

_LINES_WITH_REJECT_REASON = rf"""
    SELECT *, CASE
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN row_number() OVER (PARTITION BY {LINE_COLUMNS}) > 1 THEN 'duplicate'
        WHEN starts_with(invoice, 'C') THEN 'cancelled'
        WHEN upper(stock_code) IN ('POST', 'D', 'M', 'BANK CHARGES', 'PADS', 'DOT', 'CRUK')
            THEN 'noise_code'
        WHEN (quantity > 0 AND price > 0 AND isfinite(price)) IS NOT TRUE THEN 'non_positive'
        WHEN (regexp_full_match(invoice_date, '\d\d?\.\d\d?\.\d\d\d\d ([01]?\d|2[0-3]):[0-5]\d')
              AND year(try_strptime(invoice_date, '%d.%m.%Y %H:%M')) > 0) IS NOT TRUE
            THEN 'bad_date'
        END AS reason
    FROM invoice_lines"""

REJECTED_LINES = f"""
    SELECT *, count(*) AS n_rows FROM ({_LINES_WITH_REJECT_REASON}) WHERE reason IS NOT NULL GROUP BY ALL"""

CLEANING_FUNNEL = f"""
    SELECT step_no, step_name,
           ((SELECT count(*) FROM invoice_lines)
            - sum(count(reason)) OVER (ORDER BY step_no))::BIGINT AS n_rows,
           count(reason) AS n_removed
    FROM (VALUES (0, 'raw'), (1, 'no_customer'), (2, 'duplicate'), (3, 'cancelled'),
                 (4, 'noise_code'), (5, 'non_positive'), (6, 'bad_date')) steps(step_no, step_name)
    LEFT JOIN ({_LINES_WITH_REJECT_REASON}) ON reason = step_name
    GROUP BY step_no, step_name"""


def _build_unpivot_amounts_sql(stage: str, lines_sql: str) -> str:
    return f"""
    SELECT '{stage}' AS stage, unnest(['quantity', 'price']) AS column_name,
           unnest([quantity::DOUBLE, price]) AS value
    FROM ({lines_sql})"""


def build_boxplot_stats_sql(values_sql: str, group_column: str) -> str:
    """Build SQL for box plot statistics of ``value``, grouped by ``stage`` and ``group_column``."""
    return f"""
    SELECT stage, {group_column}, q1, q2, q3, lower_bound, upper_bound,
           count(*) FILTER (is_low) AS n_low, count(*) FILTER (is_high) AS n_high,
           min(value) FILTER (NOT is_low AND NOT is_high) AS whisker_low,
           max(value) FILTER (NOT is_low AND NOT is_high) AS whisker_high
    FROM (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound,
                 value < lower_bound - 1e-9 AS is_low, value > upper_bound + 1e-9 AS is_high
          FROM (SELECT *, quantile_cont(value, 0.25) OVER w AS q1, median(value) OVER w AS q2,
                       quantile_cont(value, 0.75) OVER w AS q3
                FROM ({values_sql}) WINDOW w AS (PARTITION BY stage, {group_column})))
    GROUP BY ALL"""


OUTLIER_THRESHOLDS = f"""
    WITH amounts AS ({_build_unpivot_amounts_sql("clean", CLEAN_LINES)}),
    bounds AS (
        SELECT column_name, quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.99) AS p99,
               p01 - 1.5 * (p99 - p01) AS low_limit, p99 + 1.5 * (p99 - p01) AS up_limit
        FROM amounts GROUP BY column_name)
    SELECT bounds.*, count(*) AS n_lines,
           count(*) FILTER (value < low_limit - 1e-9) AS n_below,
           count(*) FILTER (value > up_limit + 1e-9) AS n_above
    FROM amounts JOIN bounds USING (column_name)
    GROUP BY ALL"""

CAPPED_LINES = f"""
    SELECT invoice, stock_code, customer_id, invoice_ts, quantity, price, total_price
    FROM ({PRICED_LINES})"""

_CLEAN_AND_CAPPED_AMOUNTS = f"{_build_unpivot_amounts_sql('clean', CLEAN_LINES)} UNION ALL {_build_unpivot_amounts_sql('capped', PRICED_LINES)}"

IQR_OUTLIER_COUNTS = f"""
    SELECT stage, column_name, q1, q2, q3, lower_bound, upper_bound, n_low + n_high AS n_outliers,
           whisker_low, whisker_high
    FROM ({build_boxplot_stats_sql(_CLEAN_AND_CAPPED_AMOUNTS, "column_name")})"""

IQR_OUTLIER_LINES = f"""
    WITH lines AS ({CLEAN_LINES})
    FROM (SELECT invoice, stock_code, customer_id, invoice_ts, quantity, price,
                 (SELECT line.quantity NOT BETWEEN low - 1e-9 AND high + 1e-9
                  FROM ({limits("FROM lines", "quantity", 0.25, 0.75)})) AS quantity_outlier,
                 (SELECT line.price NOT BETWEEN low - 1e-9 AND high + 1e-9
                  FROM ({limits("FROM lines", "price", 0.25, 0.75)})) AS price_outlier
          FROM lines line)
    WHERE quantity_outlier OR price_outlier"""

MERGED_LINES = f"""
    SELECT *, 'export' AS origin FROM ({CLEAN_LINES})
    UNION ALL SELECT *, 'feed' FROM (({CLEAN_FEED}) EXCEPT ({CLEAN_LINES}))"""
