"""Train/test splitting, rebalancing, fitting and evaluation for all segments at once."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numeric import as_doubles
from tillsight.operators.balancing import class_counts, rebalance
from tillsight.operators.lookups import join_lookup
from tillsight.operators.metrics import CONFUSION_COUNTS, METRICS, binary_metrics
from tillsight.operators.models.logistic import fit_logistic, score_logistic
from tillsight.operators.models.trees import TREE_MODELS, fit_trees, score_trees
from tillsight.operators.splitting import MODEL_FEATURES, split_examples
from tillsight.runtime import checkpoint_dataframe, run_concurrently
from tillsight.settings import DEFAULTS, Settings

MODEL_TYPES = ("logistic", *TREE_MODELS)
BEST_MODEL_TYPE = "deep_boosting"

# Placeholder model types for segments that cannot be trained.
UNTRAINED_LABELS = {"single_class": "N/A (Single Class)", "too_few": "N/A (Too Few)"}

_SEGMENT_SIZES = {
    "n": "count_if(copy_no = 0)",
    "n_returned": "count_if(copy_no = 0 AND will_return = 1)",
    "n_train": "if(status = 'ok', count_if(copy_no = 0 AND usage != 'test'), NULL)",
    "n_fit": "if(status = 'ok', count_if(usage = 'train'), NULL)",
    "n_test": "if(status = 'ok', count_if(usage = 'test'), NULL)",
}


@dataclass(frozen=True)
class Experiment:
    """A train/test split, optionally rebalanced, on which models can be compared.

    In ``rows``, ``usage`` is "train", "test", "removed" for the members of a Tomek link, or
    "unused" for all rows of a segment whose ``status`` is not "ok". Synthetic rows have a
    ``copy_no`` above 0.
    """

    rows: DataFrame
    features: Sequence[str]
    by: Sequence[str]
    settings: Settings

    @classmethod
    def prepare(
        cls,
        examples: DataFrame,
        features: Sequence[str] = MODEL_FEATURES,
        by: Sequence[str] = (),
        balanced: bool | Column = False,
        settings: Settings = DEFAULTS,
    ) -> Self:
        """Split each segment into train and test sets, optionally rebalancing the training set.

        ``balanced`` may be a condition on the ``by`` columns, to rebalance only some segments.
        """
        examples = examples.select(
            *by, "customer_id", *as_doubles(features), "will_return"
        )
        usage = "CASE WHEN status != 'ok' THEN 'unused' WHEN is_test THEN 'test' ELSE 'train' END"
        split = split_examples(examples, by, settings.test_share, settings.seed)
        df = checkpoint_dataframe(
            split.selectExpr("* EXCEPT (is_test)", f"{usage} usage", "0 copy_no")
        )
        if balanced is not False:
            should_rebalance = F.lit(balanced) & (F.col("usage") == "train")
            training = rebalance(
                df.filter(should_rebalance), features, by, settings.seed
            ).selectExpr(
                "* EXCEPT (removed)",
                "'ok' AS status",
                "if(removed, 'removed', 'train') AS usage",
            )
            df = checkpoint_dataframe(
                training.unionByName(
                    df.filter(~should_rebalance), allowMissingColumns=True
                )
            )
        return cls(df, features, by, settings)

    def class_counts(self) -> DataFrame:
        """Count the training examples of each class before and after rebalancing."""
        training = self.rows.filter("usage IN ('train', 'removed')")
        return class_counts(
            training.withColumn("removed", F.col("usage") == "removed"), self.by
        )

    def scores(self, model_type: str) -> DataFrame:
        """Return non-synthetic examples with ``status``, ``is_test`` and the segment model's ``score``.

        Single-class segments use the label as the score; segments with too few examples get null.
        """
        score = (
            f"if(status = 'single_class', double(will_return), {model_type}) AS score"
        )
        return self._scored(self.rows.filter("copy_no = 0"), [model_type]).selectExpr(
            *self.by,
            "customer_id",
            "status",
            "will_return",
            "usage = 'test' AS is_test",
            score,
        )

    def predictions(self, model_types: Sequence[str] = MODEL_TYPES) -> DataFrame:
        """Return one row per test example and model, with ``model_type``, ``actual`` and ``score``."""
        scored = self._scored(self.rows.filter("usage = 'test'"), model_types)
        id_cols = [
            *self.by,
            "customer_id",
            "status",
            F.col("will_return").alias("actual"),
        ]
        return scored.unpivot(id_cols, list(model_types), "model_type", "score")

    def results(self, model_types: Sequence[str] = MODEL_TYPES) -> DataFrame:
        """Return sizes and test metrics per segment and model. Untrained segments get one row."""
        segment_keys = [*self.by, "status"]
        sizes = (F.expr(size).alias(name) for name, size in _SEGMENT_SIZES.items())
        metrics = binary_metrics(
            self.predictions(model_types), [*segment_keys, "model_type"]
        )
        placeholders = (
            F.when(F.col("status") == status, text)
            for status, text in UNTRAINED_LABELS.items()
        )
        return (
            self.rows.groupBy(*segment_keys)
            .agg(*sizes)
            .join(metrics, segment_keys, "left")
            .withColumn("model_type", F.coalesce("model_type", *placeholders))
            .withColumn("accuracy", F.expr("if(status = 'single_class', 1D, accuracy)"))
            .select(
                *self.by, "model_type", *_SEGMENT_SIZES, *CONFUSION_COUNTS, *METRICS
            )
        )

    def _scored(self, df: DataFrame, model_types: Sequence[str]) -> DataFrame:
        """Fit the models on the training set and add one probability column per model to ``df``."""
        unknown = set(model_types) - set(MODEL_TYPES)
        if unknown:
            raise ValueError(f"unknown model types: {', '.join(sorted(unknown))}")
        training = self.rows.filter("usage = 'train'")
        features = self.features
        by = self.by
        tree_models = {
            name: TREE_MODELS[name] for name in model_types if name in TREE_MODELS
        }
        train_counts = self.rows.groupBy(*by).agg(
            F.expr("count_if(usage = 'train') AS n_fit")
        )
        df, trees, weights = run_concurrently(
            df.sparkSession,
            lambda: join_lookup(df, train_counts, by, spread_by=["customer_id"]),
            lambda: (
                fit_trees(training, tree_models, features, by, self.settings)
                if tree_models
                else None
            ),
            lambda: (
                fit_logistic(training, features, by)
                if "logistic" in model_types
                else None
            ),
        )
        if trees is not None:
            df = score_trees(df, trees, list(tree_models), features, by)
        if weights is not None:
            df = score_logistic(df, weights, features, by, output="logistic")
        # Removing Tomek links can empty a tiny training set; fall back to a neutral score of 0.5.
        score_template = (
            "CASE WHEN status != 'ok' THEN NULL WHEN n_fit = 0 THEN 0.5D ELSE {} END"
        )
        return df.withColumns(
            {name: F.expr(score_template.format(name)) for name in model_types}
        )
