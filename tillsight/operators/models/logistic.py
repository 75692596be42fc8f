"""Logistic regression with an L2 penalty on both the weights and the intercept.

Newton's method is robust to unscaled features and needs about ten passes. Each pass sums the loss,
gradient and Hessian of all segments' models at once, whereas MLlib would fit them one by one.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.lookups import join_lookup
from tillsight.operators.points import PointSet
from tillsight.operators.splitting import MODEL_FEATURES
from tillsight.reporting import log
from tillsight.runtime import iter_row_batches, create_small_dataframe

L2_PENALTY = 1.0
MAX_ITERATIONS = 200
# A model has converged when its next step would change the loss and each weight by less than these
# relative tolerances. The loss alone is unreliable: an extreme outlier keeps it flat for many steps.
LOSS_TOLERANCE = 1e-10
WEIGHT_TOLERANCE = 1e-3
MODELS_PER_BATCH = 10_000


def fit_logistic(
    examples: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit one logistic regression per segment.

    The result has one row per segment with ``by``, ``intercept`` and ``<feature>_weight``, and can
    be saved like any other table.
    """
    spark = examples.sparkSession
    schema = examples.selectExpr(
        *by, *(f"0D AS {name}" for name in _coefficient_columns(features))
    ).schema
    models = create_small_dataframe(spark, [], schema)
    for segments, batch_df in _iter_segment_batches(examples, by):
        with PointSet(batch_df, ["model_no", "will_return", *features]) as points:
            weights = _minimise(points, np.zeros((len(segments), 1 + len(features))))
        rows = [
            (*segment, *coefs) for segment, coefs in zip(segments, weights.tolist())
        ]
        models = models.union(create_small_dataframe(spark, rows, schema))
    return models


def score_logistic(
    df: DataFrame,
    models: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    by: Sequence[str] = (),
    output: str = "score",
) -> DataFrame:
    """Add each row's probability of returning under its segment's model; null if there is none."""
    margin = " + ".join(
        ["intercept", *(f"`{name}` * `{name}_weight`" for name in features)]
    )
    joined = join_lookup(df, models, by, spread_by=["customer_id"])
    scored = joined.withColumn(output, F.expr(f"1 / (1 + exp(-({margin})))"))
    return scored.drop(*_coefficient_columns(features))


def _coefficient_columns(features: Sequence[str]) -> list[str]:
    return ["intercept", *(f"{name}_weight" for name in features)]


def _iter_segment_batches(
    examples: DataFrame, by: Sequence[str]
) -> Iterator[tuple[list[tuple], DataFrame]]:
    """Yield batches of segment keys and their examples, indexed within the batch by ``model_no``."""
    if not by:
        yield [()], examples.withColumn("model_no", F.lit(0))
        return
    schema = examples.selectExpr(*by, "0 AS model_no").schema
    for segments in map(
        sorted, iter_row_batches(examples.select(*by).distinct(), MODELS_PER_BATCH)
    ):
        rows = [(*segment, model_idx) for model_idx, segment in enumerate(segments)]
        model_lookup = create_small_dataframe(examples.sparkSession, rows, schema)
        yield segments, examples.join(F.broadcast(model_lookup), list(by))


def _minimise(points: PointSet, weights: np.ndarray) -> np.ndarray:
    """Run Newton's method for every model, backtracking when a step fails to lower its loss."""
    n_models, n_coefs = weights.shape
    best_loss = np.full(n_models, np.inf)
    step = np.zeros_like(weights)
    expected_decrease = np.full(n_models, np.inf)
    for _ in range(MAX_ITERATIONS):
        trial = weights + step
        sums = points.total(partial(_newton_sums, trial))
        loss = sums[:, 0] + L2_PENALTY / 2 * (trial**2).sum(axis=1)
        gradient = sums[:, 1 : 1 + n_coefs] + L2_PENALTY * trial
        hessian = sums[:, 1 + n_coefs :].reshape(
            n_models, n_coefs, n_coefs
        ) + L2_PENALTY * np.eye(n_coefs)
        newton_step = -np.linalg.solve(hessian, gradient[..., None])[..., 0]

        accepted = loss <= best_loss * (1 + LOSS_TOLERANCE)
        weights[accepted], best_loss[accepted] = trial[accepted], loss[accepted]
        step = np.where(accepted[:, None], newton_step, step / 4)
        expected_decrease = np.where(
            accepted, -(gradient * newton_step).sum(axis=1), expected_decrease / 4
        )
        weights_converged = (np.abs(step) <= WEIGHT_TOLERANCE * np.abs(weights)).all(
            axis=1
        )
        if (
            expected_decrease
            <= np.where(weights_converged, LOSS_TOLERANCE, LOSS_TOLERANCE**2)
            * best_loss
        ).all():
            break
    else:
        log.warning(
            "The logistic regression has not converged in %d passes", MAX_ITERATIONS
        )
    return weights


def _newton_sums(weights: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Return each model's loss, gradient and flattened Hessian, summed over this block."""
    model_idx = block[:, 0].astype(int)
    label = block[:, 1]
    inputs = np.vstack([np.ones(len(block)), block[:, 2:].T])
    sign = 2 * label - 1
    margin = sign * (weights[model_idx].T * inputs).sum(axis=0)
    loss = np.logaddexp(0, -margin)
    # Compute both directly: using 1 - p for the smaller one would cause catastrophic cancellation.
    p_correct = np.exp(-loss)
    p_incorrect = np.exp(-np.logaddexp(0, margin))
    gradient = -sign * p_incorrect * inputs
    hessian = (a * b for a in p_correct * p_incorrect * inputs for b in inputs)
    terms = (loss, *gradient, *hessian)
    return np.column_stack(
        [np.bincount(model_idx, term, len(weights)) for term in terms]
    )
