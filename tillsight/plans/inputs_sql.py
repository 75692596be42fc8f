"""DuckDB SQL for the preprocessed inputs, used to build each job's result query."""

LINE_COLUMNS = """invoice, stock_code, description, quantity, invoice_date, price, customer_id,
                  country"""
FEATURES = ("recency", "frequency", "monetary", "t")


def clean(lines_sql: str) -> str:
    """Build SQL that selects deduplicated, valid purchase lines and parses ``invoice_ts``."""
    return rf"""
    SELECT DISTINCT {LINE_COLUMNS}, try_strptime(invoice_date, '%d.%m.%Y %H:%M') AS invoice_ts
    FROM ({lines_sql})
    WHERE customer_id IS NOT NULL
      AND NOT coalesce(starts_with(invoice, 'C'), false)
      AND coalesce(upper(stock_code), '')
          NOT IN ('POST', 'D', 'M', 'BANK CHARGES', 'PADS', 'DOT', 'CRUK')
      AND quantity > 0 AND price > 0 AND isfinite(price)
      AND regexp_full_match(invoice_date, '\d\d?\.\d\d?\.\d\d\d\d ([01]?\d|2[0-3]):[0-5]\d')
      AND year(invoice_ts) > 0"""


def limits(
    source_sql: str, column: str, lower: float = 0.01, upper: float = 0.99
) -> str:
    """Build a one-row query for two percentiles and the limits 1.5x their range beyond them."""
    return f"""
    SELECT quantile_cont({column}::DOUBLE, {lower}) AS p_low,
           quantile_cont({column}::DOUBLE, {upper}) AS p_high,
           p_low - 1.5 * (p_high - p_low) AS low,
           p_high + 1.5 * (p_high - p_low) AS high
    FROM ({source_sql})"""


def capped(
    source_sql: str, columns: tuple[str, ...], fitted_on: str = "FROM to_cap"
) -> str:
    """Build SQL that caps ``columns`` at limits computed from the ``fitted_on`` query."""
    cap_exprs = ", ".join(f"""(SELECT least(greatest(to_cap.{name}::DOUBLE, low), high)
             FROM ({limits("FROM fitted", name)})) AS {name}""" for name in columns)
    return f"""
    WITH to_cap AS ({source_sql}), fitted AS ({fitted_on}) SELECT * REPLACE ({cap_exprs}) FROM to_cap"""


def build_priced_lines_sql(lines_sql: str, fitted_on: str = "FROM to_cap") -> str:
    """Build SQL that caps quantity and price and adds ``total_price``."""
    capped_sql = capped(lines_sql, ("quantity", "price"), fitted_on)
    return f"SELECT *, quantity * price AS total_price FROM ({capped_sql})"


def build_z_scores_sql(customers_sql: str, fitted_on: str) -> str:
    """Build SQL for z-scores using the limits, means and standard deviations of ``fitted_on``."""
    z_score_exprs = ", ".join(
        f"""(SELECT if(varies, (own.{name} - mean) / deviation, 0)
             FROM (SELECT min({name}) < max({name}) AS varies, avg({name}) AS mean,
                          stddev_pop({name}) AS deviation FROM basis)) AS {name}_z"""
        for name in FEATURES
    )
    return f"""
    WITH basis AS ({capped(fitted_on, FEATURES)})
    SELECT customer_id, {z_score_exprs} FROM ({capped(customers_sql, FEATURES, fitted_on)}) own"""


def distance(left: str, right: str) -> str:
    """Build a SQL expression for the Euclidean distance between the z-scores of two rows."""
    return f"sqrt({' + '.join(f'({left}.{name}_z - {right}.{name}_z) ** 2' for name in FEATURES)})"


CLEAN_LINES = clean("FROM invoice_lines")
CLEAN_FEED = clean("FROM invoice_feed")
PRICED_LINES = build_priced_lines_sql(CLEAN_LINES)

COMPLETE_CUSTOMERS = """
    FROM customer_features
    WHERE recency IS NOT NULL AND frequency IS NOT NULL AND isfinite(monetary) AND isfinite(t)"""
CAPPED_CUSTOMERS = capped(COMPLETE_CUSTOMERS, FEATURES)
SCALED_CUSTOMERS = build_z_scores_sql(COMPLETE_CUSTOMERS, COMPLETE_CUSTOMERS)

LABELLED_CUSTOMERS = """
    SELECT customer_id, recency, frequency, monetary, will_return
    FROM customer_features
    WHERE will_return IN (0, 1)
      AND recency IS NOT NULL AND frequency IS NOT NULL AND isfinite(monetary)"""

ASSIGNMENTS = "SELECT DISTINCT * FROM customer_segments WHERE segment_id IS NOT NULL"
CENTRES = (
    "FROM profile_centres WHERE isfinite(recency_z + frequency_z + monetary_z + t_z)"
)


def in_every_scheme(customers_sql: str) -> str:
    """Build SQL that joins customers to their segment in every scheme, using -1 if unassigned."""
    return f"""
    SELECT c.*, coalesce(segment_id, -1) AS segment_id
    FROM (SELECT *, unnest((SELECT list(DISTINCT scheme) FROM customer_segments)) AS scheme
          FROM ({customers_sql})) c
    LEFT JOIN ({ASSIGNMENTS}) USING (customer_id, scheme)"""
