"""Test every evaluation and profiling job against hand-calculated results on a small dataset."""

import pytest

from tests.support import JobResults, write_tables
from tillsight.operators.metrics import CLASS_NAMES
from tillsight.plans import evaluation, profiling

DEEP_MODEL = "deep_boosting"
# Customers 1, 2 and 4 return. The "tier" scheme puts 1-3 in segment 1 and 4-5 in segment 2.
OUTCOMES = {1: 1, 2: 1, 3: 0, 4: 1, 5: 0}
TIERS = {1: 1, 2: 1, 3: 1, 4: 2, 5: 2}
GLOBAL_SCORES = {1: 0.9, 2: 0.5, 3: 0.6, 4: 0.2, 5: 0.2}
TIER_SCORES = {1: 0.8, 2: 0.3, 3: 0.4, 4: 0.7, 5: 0.1}
TABLES = {
    "score_log": [
        *(
            (c, "global", 0, True, DEEP_MODEL, OUTCOMES[c], s)
            for c, s in GLOBAL_SCORES.items()
        ),
        *(
            (c, "tier", TIERS[c], True, DEEP_MODEL, OUTCOMES[c], s)
            for c, s in TIER_SCORES.items()
        ),
        (1, "tier", 1, True, DEEP_MODEL, 1, 0.8),
        (6, "tier", 1, True, DEEP_MODEL, None, 0.8),
        (7, "tier", 1, True, DEEP_MODEL, 1, -1.0),
    ],
    "customer_features": [
        (c, 10 * c, 2, 100.0 * c, 5.0, OUTCOMES.get(c, 0)) for c in range(1, 7)
    ],
    "customer_segments": [(c, "tier", TIERS.get(c)) for c in (1, 1, 2, 3, 4, 5, 6)],
    "segment_names": [("tier", 2, "Gold", 1)],
    "invoice_lines": [
        (str(c), "A", "mug", c, "1.3.2023 9:00", 2.0, c, "X") for c in range(1, 7)
    ],
}
GLOBAL = ("global", True, DEEP_MODEL)
TIER = ("tier", True, DEEP_MODEL)
TIER_MEANS = (
    2,
    (2 / 3 + 1) / 2,
    1,
    (1 / 2 + 1) / 2,
    (2 / 3 + 1) / 2,
    (1 / 2 + 1) / 2,
    1,
)
EXPECTED = {
    evaluation.holdout_metrics: [
        (
            "global",
            True,
            0,
            DEEP_MODEL,
            5,
            1,
            1,
            2,
            1,
            2 / 5,
            1 / 2,
            1 / 3,
            2 / 5,
            3.5 / 6,
            1,
        ),
        ("tier", True, 1, DEEP_MODEL, 3, 1, 0, 1, 1, 2 / 3, 1, 1 / 2, 2 / 3, 1 / 2, 1),
        ("tier", True, 2, DEEP_MODEL, 2, 1, 0, 0, 1, 1, 1, 1, 1, 1, 1),
    ],
    evaluation.pooled_roc_auc: [(*GLOBAL, 3, 2, 4, 3.5 / 6), (*TIER, 3, 2, 5, 5 / 6)],
    evaluation.avg_by_classifier: [(True, DEEP_MODEL, *TIER_MEANS)],
    evaluation.avg_by_combination: [(True, "tier", DEEP_MODEL, *TIER_MEANS)],
    evaluation.approach_comparison: [
        ("No Clustering (Balanced)", DEEP_MODEL, 2 / 5, 3.5 / 6, 2),
        ("tier + Balanced", DEEP_MODEL, 5 / 6, 3 / 4, 1),
    ],
    evaluation.head_to_head: [
        ("Global + SMOTE", None, None, None, 2 / 5, 2),
        ("tier + SMOTE", None, None, None, 5 / 6, 1),
    ],
    evaluation.delta_f1: [("tier", DEEP_MODEL, 5 / 6, 2 / 5, 13 / 30, 1300 / 12, 1)],
    evaluation.confusion_matrix: [
        (*GLOBAL, 0, 0, 1, 1 / 2),
        (*GLOBAL, 0, 1, 1, 1 / 2),
        (*GLOBAL, 1, 0, 2, 2 / 3),
        (*GLOBAL, 1, 1, 1, 1 / 3),
        (*TIER, 0, 0, 2, 1),
        (*TIER, 0, 1, 0, 0),
        (*TIER, 1, 0, 1, 1 / 3),
        (*TIER, 1, 1, 2, 2 / 3),
    ],
    evaluation.classification_report: [
        (*GLOBAL, CLASS_NAMES[0], 1 / 3, 1 / 2, 2 / 5, 2),
        (*GLOBAL, CLASS_NAMES[1], 1 / 2, 1 / 3, 2 / 5, 3),
        (*GLOBAL, "accuracy", None, None, 2 / 5, 5),
        (*GLOBAL, "macro avg", 5 / 12, 5 / 12, 2 / 5, 5),
        (*GLOBAL, "weighted avg", 13 / 30, 2 / 5, 2 / 5, 5),
        (*TIER, CLASS_NAMES[0], 2 / 3, 1, 4 / 5, 2),
        (*TIER, CLASS_NAMES[1], 1, 2 / 3, 4 / 5, 3),
        (*TIER, "accuracy", None, None, 4 / 5, 5),
        (*TIER, "macro avg", 5 / 6, 5 / 6, 4 / 5, 5),
        (*TIER, "weighted avg", 13 / 15, 4 / 5, 4 / 5, 5),
    ],
    profiling.segment_sizes: [("tier", 1, 3, 60), ("tier", 2, 2, 40)],
    profiling.centroid_summary: [
        ("tier", 1, 20, 2, 200, 5, 3, 50, 200 / 3),
        ("tier", 2, 45, 2, 450, 5, 2, 100 / 3, 50),
    ],
    profiling.centroid_heatmap: [
        *(("tier", segment, "frequency", 2, None) for segment in (1, 2)),
        *(("tier", segment, "t", 5, None) for segment in (1, 2)),
        ("tier", 1, "recency", 20, 0),
        ("tier", 2, "recency", 45, 1),
        ("tier", 1, "monetary", 200, 0),
        ("tier", 2, "monetary", 450, 1),
    ],
    profiling.return_rate_by_segment: [
        ("tier", -1, "No Cluster", 1, 0, 0, "low", 50),
        ("tier", 1, "1", 3, 2, 200 / 3, "high", 50),
        ("tier", 2, "Gold", 2, 1, 50, "high", 50),
    ],
    profiling.size_vs_return_rate: [
        ("tier", 1, "C1: 1", 3, 60, 200 / 3, 1),
        ("tier", 2, "C2: Gold", 2, 40, 50, 2),
    ],
    profiling.segment_revenue: [
        ("tier", 1, 3, 12, 40, 2, 100),
        ("tier", 2, 2, 18, 60, 1, 60),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return JobResults(
        spark, write_tables(tmp_path_factory.mktemp("worked"), **TABLES), EXPECTED
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_calculated_result(results, job):
    rows = [tuple(row.values()) for row in results.table(job).to_pylist()]
    assert sorted(rows) == [pytest.approx(row) for row in sorted(EXPECTED[job])]
