"""DuckDB SQL for descriptive statistics of the customer features."""

from tillsight.plans.inputs_sql import CAPPED_CUSTOMERS, COMPLETE_CUSTOMERS, FEATURES
from tillsight.plans.lines_sql import build_boxplot_stats_sql


def _build_unpivot_features_sql(stage: str, customers_sql: str) -> str:
    return f"""
    SELECT customer_id, '{stage}' AS stage, unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS value
    FROM ({customers_sql})"""


_CAPPED_VALUES = _build_unpivot_features_sql("capped", CAPPED_CUSTOMERS)
_RAW_AND_CAPPED_VALUES = f"{_build_unpivot_features_sql('raw', COMPLETE_CUSTOMERS)} UNION ALL {_CAPPED_VALUES}"

CAPPED_FEATURES = f"SELECT customer_id, {', '.join(FEATURES)} FROM ({CAPPED_CUSTOMERS})"

SUMMARY_STATS = f"""
    SELECT stage, feature, count(*) AS n, avg(value) AS mean_value, stddev_samp(value) AS std_value,
           min(value) AS min_value,
           quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.25) AS p25,
           quantile_cont(value, 0.50) AS p50, quantile_cont(value, 0.75) AS p75,
           quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99,
           max(value) AS max_value
    FROM ({_RAW_AND_CAPPED_VALUES})
    GROUP BY ALL"""

SKEW_AND_KURTOSIS = f"""
    WITH moments AS (
        SELECT feature, count(*) AS n, if(min(value) < max(value), avg(gap ** 2), NULL) AS m2,
               avg(gap ** 3) / m2 ** 1.5 AS g1, avg(gap ** 4) / m2 ** 2 - 3 AS g2
        FROM (SELECT *, value - avg(value) OVER (PARTITION BY feature) AS gap FROM ({_CAPPED_VALUES}))
        GROUP BY feature)
    SELECT feature, n, g1 AS skew_population, g2 AS kurtosis_population,
           if(n < 3, NULL, g1 * sqrt(n * (n - 1)) / (n - 2)) AS skew_sample,
           if(n < 4, NULL, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))) AS kurtosis_sample
    FROM moments"""

HISTOGRAMS = f"""
    WITH long AS ({_CAPPED_VALUES}),
    ranges AS (
        SELECT feature, count(*) AS total, if(min(value) = max(value), 0.5, 0) AS margin,
               min(value) - margin AS low, max(value) + margin AS high
        FROM long GROUP BY feature),
    bins AS (
        SELECT *, (high - low) / n_bins AS width, unnest(range(n_bins))::INTEGER AS bin_no
        FROM (SELECT *, unnest([40, 50]) AS n_bins FROM ranges))
    SELECT bins.feature, n_bins, bin_no, low + bin_no * width AS bin_low,
           low + (bin_no + 1) * width AS bin_high, count(value) AS n, n / total / width AS density
    FROM bins LEFT JOIN long
      ON long.feature = bins.feature
     AND (value - low) / width + 1e-9 >= bin_no
     AND ((value - low) / width + 1e-9 < bin_no + 1 OR bin_no = n_bins - 1)
    GROUP BY bins.feature, n_bins, bin_no, low, width, total"""

DENSITIES = f"""
    WITH long AS ({_CAPPED_VALUES}),
    grid AS (
        SELECT *, low - (high - low) / 2 + grid_no * 2 * (high - low) / 999 AS x
        FROM (SELECT feature, min(value) AS low, max(value) AS high,
                     stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
                     unnest(range(1000))::INTEGER AS grid_no
              FROM long GROUP BY feature HAVING low < high)),
    curves AS (
        SELECT feature, grid_no, x, bandwidth,
               avg(exp(-pow((x - value) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS mean
        FROM grid JOIN long USING (feature) GROUP BY ALL)
    SELECT * EXCLUDE mean, if(mean < 1e-12, 0, mean) AS density FROM curves"""

BOXPLOT_STATS = f"""
    SELECT stage, feature, q1, q2, q3, whisker_low, whisker_high, n_low, n_high
    FROM ({build_boxplot_stats_sql(_RAW_AND_CAPPED_VALUES, "feature")})"""

CORRELATIONS = f"WITH customers AS ({CAPPED_CUSTOMERS})" + " UNION ALL ".join(f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n,
           if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM customers""" for a in FEATURES for b in FEATURES)
