"""DuckDB SQL for evaluating and comparing the logged models."""

_PREDICTIONS = """
    SELECT DISTINCT *, (score > 0.5)::INTEGER AS predicted
    FROM score_log WHERE actual IN (0, 1) AND score BETWEEN 0 AND 1"""

_MEAN_METRIC_EXPRS = """count(*) AS n_segments, avg(accuracy) AS accuracy,
            avg(precision_score) AS precision_score, avg(recall_score) AS recall_score,
            avg(f1_score) AS f1_score, avg(roc_auc) AS roc_auc"""


def _build_metrics_sql(group_by: str) -> str:
    """Build a query for counts and metrics per group. AUC uses the rank sum of the positives."""
    return f"""
    SELECT {group_by}, count(*) AS n,
           count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
           count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
           count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
           count(*) FILTER (actual = 0 AND predicted = 0) AS tn,
           (tp + tn) / n AS accuracy,
           tp / greatest(tp + fp, 1) AS precision_score,
           tp / greatest(tp + fn, 1) AS recall_score,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
           (avg(place) FILTER (actual = 1) - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS roc_auc,
           count(DISTINCT score) AS n_scores
    FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS place
          FROM ({_PREDICTIONS}) WINDOW w AS (PARTITION BY {group_by} ORDER BY score))
    GROUP BY {group_by}"""


def _build_rank_sql(
    source_sql: str, ties: str, within: str = "true", value: str = "f1_score"
) -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY {within}
                                 ORDER BY round({value}, 9) DESC NULLS LAST, {ties})::INT AS f1_rank
    FROM ({source_sql})"""


_PER_SEGMENT_METRICS = _build_metrics_sql("scheme, balanced, segment_id, model_type")
POOLED_METRICS = _build_metrics_sql("scheme, balanced, model_type")

SEGMENT_METRICS = _build_rank_sql(
    f"SELECT * EXCLUDE n_scores FROM ({_PER_SEGMENT_METRICS})",
    "model_type",
    "scheme, balanced, segment_id",
)

POOLED_ROC_AUC = f"""
    SELECT scheme, balanced, model_type, tp + fn AS n_positive, fp + tn AS n_negative, n_scores,
           roc_auc
    FROM ({POOLED_METRICS})"""

MEAN_METRICS_BY_MODEL = _build_rank_sql(
    f"""SELECT balanced, model_type, {_MEAN_METRIC_EXPRS}
        FROM ({_PER_SEGMENT_METRICS}) WHERE scheme != 'global' GROUP BY ALL""",
    ties="model_type",
    within="balanced",
)

MEAN_METRICS_BY_SCHEME_AND_MODEL = _build_rank_sql(
    f"""SELECT balanced, scheme, model_type, {_MEAN_METRIC_EXPRS}
        FROM ({_PER_SEGMENT_METRICS}) WHERE scheme != 'global' GROUP BY ALL""",
    ties="scheme, model_type",
    within="balanced",
)

APPROACH_COMPARISON = _build_rank_sql(
    f"""SELECT CASE WHEN scheme != 'global' THEN scheme || ' + Balanced'
                    WHEN balanced THEN 'No Clustering (Balanced)'
                    ELSE 'No Clustering (Original)' END AS approach,
               model_type, avg(f1_score) AS f1_score, avg(roc_auc) AS roc_auc
        FROM ({_PER_SEGMENT_METRICS}) WHERE balanced OR scheme = 'global' GROUP BY ALL""",
    ties="approach, model_type",
)

F1_TABLE = _build_rank_sql(
    f"""SELECT CASE WHEN scheme != 'global' THEN scheme || ' + SMOTE'
                    WHEN balanced THEN 'Global + SMOTE' ELSE 'Global (no SMOTE)' END AS approach,
               avg(f1_score) FILTER (model_type = 'logistic') AS logistic,
               avg(f1_score) FILTER (model_type = 'forest') AS forest,
               avg(f1_score) FILTER (model_type = 'boosting') AS boosting,
               avg(f1_score) FILTER (model_type = 'deep_boosting') AS deep_boosting
        FROM ({_PER_SEGMENT_METRICS}) WHERE balanced OR scheme = 'global' GROUP BY ALL""",
    ties="approach",
    value="deep_boosting",
)

_GAINS = f"""
    WITH means AS (
        SELECT scheme, model_type, avg(f1_score) AS f1_score
        FROM ({_PER_SEGMENT_METRICS}) WHERE balanced GROUP BY ALL),
    baseline AS (
        SELECT f1_score FROM means WHERE scheme = 'global' AND model_type = 'deep_boosting')
    SELECT *, f1_score - baseline_f1 AS f1_gain, 100 * f1_gain / nullif(baseline_f1, 0) AS gain_pct
    FROM (SELECT *, (FROM baseline) AS baseline_f1 FROM means WHERE scheme != 'global')"""

F1_GAINS = f"FROM ({_build_rank_sql(_GAINS, 'scheme, model_type')}) WHERE f1_rank <= 10"

CONFUSION_MATRIX = f"""
    SELECT *, n / nullif(sum(n) OVER (PARTITION BY scheme, balanced, model_type, actual), 0)
              AS share_of_actual
    FROM (SELECT scheme, balanced, model_type, unnest([0, 0, 1, 1]) AS actual,
                 unnest([0, 1, 0, 1]) AS predicted, unnest([tn, fp, fn, tp]) AS n
          FROM ({POOLED_METRICS}))"""

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT *, hits / greatest(claimed, 1) AS p, hits / greatest(support, 1) AS r,
               2 * hits / greatest(claimed + support, 1) AS f
        FROM (SELECT scheme, balanced, model_type,
                     unnest(['Not Return (0)', 'Will Return (1)']) AS row_name,
                     unnest([tn, tp]) AS hits, unnest([tn + fn, tp + fp]) AS claimed,
                     unnest([tn + fp, tp + fn]) AS support
              FROM ({POOLED_METRICS})))
    SELECT scheme, balanced, model_type, row_name, p AS precision_score, r AS recall_score,
           f AS f1_score, support
    FROM classes
    UNION ALL
    SELECT scheme, balanced, model_type, unnest(['accuracy', 'macro avg', 'weighted avg']),
           unnest([NULL, avg(p), sum(p * support) / sum(support)]),
           unnest([NULL, avg(r), sum(r * support) / sum(support)]),
           unnest([sum(hits) / sum(support), avg(f), sum(f * support) / sum(support)]),
           sum(support)::BIGINT
    FROM classes GROUP BY scheme, balanced, model_type"""
