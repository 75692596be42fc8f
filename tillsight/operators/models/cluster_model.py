"""Cluster-then-predict as one model, which can be saved and applied to other customers later."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.balancing import rebalance
from tillsight.operators.clustering.centres import Centres
from tillsight.operators.clustering.kmeans import fit_kmeans
from tillsight.operators.clustering.segmentation import resolve_n_clusters
from tillsight.operators.lookups import join_lookup
from tillsight.operators.models.experiments import BEST_MODEL_TYPE
from tillsight.operators.models.trees import TREE_MODELS, fit_trees, score_trees
from tillsight.operators.points import PointSet
from tillsight.operators.rfmt import FEATURES
from tillsight.operators.scaling import Scaler
from tillsight.operators.splitting import MODEL_FEATURES, split_plan
from tillsight.runtime import checkpoint_dataframe, run_concurrently
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.outputs import Outputs

SCORE_COLUMNS = ("cluster_score", "global_score")

# Sentinel cluster ID for the global model, which is trained on all customers.
GLOBAL_CLUSTER_ID = -1

_TABLES = ("model_scaler", "model_centres", "model_clusters", "model_trees")


@dataclass(frozen=True)
class ClusterModel:
    """A scaler, k-means centres, and per-cluster and global boosted trees.

    ``clusters`` has the example counts ``n`` and ``n_returned`` for each ``cluster``, and
    ``n_fit``, the number of rows its trees were trained on.
    """

    scaler: Scaler
    centres: Centres
    clusters: DataFrame
    trees: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, settings: Settings = DEFAULTS) -> Self:
        """Fit on all examples, which have ``customer_id``, the four features and ``will_return``.

        Every training set is rebalanced. A cluster needs at least two examples of each class to
        get its own trees.
        """
        if settings.method != "kmeans":
            raise ValueError(
                f"a saved model has k-means clusters, not those of {settings.method}"
            )
        scaler = Scaler.fit(examples, FEATURES)
        with PointSet(scaler.with_z_scores(examples), scaler.columns) as points:
            k, _ = resolve_n_clusters(points, settings)
            kmeans = fit_kmeans(points, k, settings.seed)
        means = kmeans.numbered_means()
        centres = Centres(list(range(len(means))), means, scaler.columns)

        clustered = kmeans.label(points.frame, scaler.columns)
        clustered = clustered.withColumn(
            "cluster", F.explode(F.array("cluster", F.lit(GLOBAL_CLUSTER_ID)))
        )
        return cls(scaler, centres, *_fit_per_cluster(clustered, settings))

    def save(self, outputs: Outputs) -> None:
        """Save everything needed for scoring as four tables named ``model_*``."""
        spark = outputs.spark
        dfs = (
            self.scaler.to_frame(spark),
            self.centres.to_frame(spark),
            self.clusters,
            self.trees,
        )
        run_concurrently(
            spark, *(partial(outputs.save, *table) for table in zip(_TABLES, dfs))
        )

    @classmethod
    def load(cls, outputs: Outputs) -> Self:
        """Load a model written by ``save``."""
        scaler_df, centres, clusters, trees = map(outputs.read, _TABLES)
        scaler = Scaler.from_frame(scaler_df)
        return cls(scaler, Centres.from_frame(centres, scaler.columns), clusters, trees)

    def score(self, customers: DataFrame) -> DataFrame:
        """Return each customer's nearest ``cluster``, ``cluster_score`` and ``global_score``.

        Where no trees were fitted, the score falls back to the training examples' return rate.
        """
        assigned = self.centres.assign(self.scaler.with_z_scores(customers))
        assigned = assigned.selectExpr(
            "customer_id", "int(centre_id) AS cluster", *MODEL_FEATURES
        )
        scored = score_trees(
            assigned, self._per_cluster(self.trees), SCORE_COLUMNS, by=["cluster"]
        )

        return_rate = F.when(F.col("n_fit") == 0, F.col("n_returned") / F.col("n"))
        columns = (
            F.max(F.when(F.col("model") == s, return_rate)).alias(f"{s}_share")
            for s in SCORE_COLUMNS
        )
        fallback_scores = (
            self._per_cluster(self.clusters).groupBy("cluster").agg(*columns)
        )
        return join_lookup(
            scored, fallback_scores, ["cluster"], spread_by=["customer_id"]
        ).select(
            "customer_id",
            "cluster",
            *(F.coalesce(name, f"{name}_share").alias(name) for name in SCORE_COLUMNS),
        )

    def _per_cluster(self, model_df: DataFrame) -> DataFrame:
        """Replicate global rows to every cluster, so both models share one shuffle of customers."""
        is_cluster_model = F.col("cluster") != GLOBAL_CLUSTER_ID
        all_clusters = F.lit(self.centres.ids).cast("array<int>")
        target_clusters = F.when(is_cluster_model, F.array("cluster")).otherwise(
            all_clusters
        )
        tagged = model_df.withColumn(
            "model",
            F.when(is_cluster_model, SCORE_COLUMNS[0]).otherwise(SCORE_COLUMNS[1]),
        )
        return tagged.withColumn("cluster", F.explode(target_clusters))


def _fit_per_cluster(
    clustered: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Fit all clusters in the same Spark jobs and return their sizes and trees."""
    by = ["cluster"]
    sizes = checkpoint_dataframe(
        split_plan(clustered, by).select(*by, "n", "n_returned", "status")
    )
    trainable = join_lookup(clustered, sizes, by, spread_by=["customer_id"])
    trainable = trainable.filter(f"status = 'ok' OR cluster = {GLOBAL_CLUSTER_ID}")
    training = checkpoint_dataframe(
        rebalance(trainable, by=by, seed=settings.seed).filter("NOT removed")
    )
    models = {BEST_MODEL_TYPE: TREE_MODELS[BEST_MODEL_TYPE]}
    clusters = sizes.join(training.groupBy(*by).count(), by, "left")
    return (
        clusters.selectExpr(*by, "n", "n_returned", "coalesce(count, 0) AS n_fit"),
        fit_trees(training, models, by=by, settings=settings),
    )
