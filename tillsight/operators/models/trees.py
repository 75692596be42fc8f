"""Train and score random forests and gradient-boosted trees per segment.

Boosting trains on all rows of a segment, aggregating statistics across partitions on each pass.
In a segmented fit, segments that fit in one task train in parallel and produce identical trees.
Unpruned tree size scales with the training data, so a forest uses at most ``max_forest_rows``
examples per segment.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillsight.functions.numeric import as_doubles
from tillsight.functions.seeded import random_fraction
from tillsight.operators.lookups import join_lookup, broadcast_join
from tillsight.operators.models.binned import BinnedRows, grow_across_tasks
from tillsight.operators.models.boosting import (
    Boosting,
    BoostingTrainer,
    train_in_memory,
)
from tillsight.operators.models.forest import Forest
from tillsight.operators.models.tree import Tree
from tillsight.operators.splitting import MODEL_FEATURES
from tillsight.runtime import (
    MAX_ROWS_PER_TASK,
    MIN_ROWS_PER_TASK,
    checkpoint_dataframe,
    iter_row_batches,
    create_small_dataframe,
)
from tillsight.settings import DEFAULTS, Settings

TREE_MODELS = {
    "forest": Forest(),
    "boosting": Boosting(depth=3),
    "deep_boosting": Boosting(depth=6, penalty=1.0),
}

MAX_ROWS_BOOSTED_IN_MEMORY = 200_000
THRESHOLD_SAMPLE_ROWS = 50_000
SEGMENTS_PER_PASS = 32
TASKS_PER_CORE = 2
ROWS_SCORED_AT_ONCE = 16_384


def fit_trees(
    train_df: DataFrame,
    models: Mapping[str, Forest | Boosting] = TREE_MODELS,
    features: Sequence[str] = MODEL_FEATURES,
    by: Sequence[str] = (),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the models and return a writable table of nodes per segment, ``model`` and ``tree``."""
    sample_key = random_fraction(
        settings.seed, "tree rows", "customer_id", *as_doubles(features)
    )
    df = train_df.select(
        *by, *as_doubles(features), "will_return", sample_key.alias("_draw")
    )
    stats_df = df.groupBy(*by).agg(
        F.count("*").alias("_n"), F.avg("will_return").alias("_rate")
    )
    df = join_lookup(df, stats_df, by, spread_by=["_draw"])
    boosting_models = {
        name: model for name, model in models.items() if isinstance(model, Boosting)
    }
    large_df = df.filter(~_is_small_segment(by))
    tree_dfs = (
        _fit_distributed(large_df, boosting_models, features, by)
        if boosting_models
        else []
    )
    return checkpoint_dataframe(
        reduce(
            DataFrame.unionByName,
            tree_dfs,
            _fit_in_tasks(df, models, features, by, settings),
        )
    )


def score_trees(
    df: DataFrame,
    trees_df: DataFrame,
    names: Sequence[str] = tuple(TREE_MODELS),
    features: Sequence[str] = MODEL_FEATURES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a probability column for each named model, null for segments without that model.

    Each segment's rows are split into blocks, and its trees are replicated to every block.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    parallelism = F.least(F.ceil(F.count("*") / MIN_ROWS_PER_TASK), F.lit(cores))
    n_blocks = F.greatest(parallelism, F.ceil(F.count("*") / MAX_ROWS_PER_TASK)).alias(
        "_n_blocks"
    )
    block_counts_df = checkpoint_dataframe(df.groupBy(*by).agg(n_blocks))
    columns = df.columns

    def score_block(block: pa.Table, tree_table: pa.Table) -> pa.Table:
        values = _to_feature_matrix(block, features)
        scored = block.select(columns)
        for name in names:
            scored = scored.append_column(
                name, _predict_probabilities(tree_table, name, values)
            )
        return scored

    def group_by_block(
        input_df: DataFrame, block_id: Column, spread_by: str
    ) -> GroupedData:
        joined_df = join_lookup(input_df, block_counts_df, by, [spread_by])
        return _group_by_segment_part(joined_df.withColumn("_part", block_id), by)

    row_blocks = group_by_block(
        df, F.pmod(F.xxhash64("customer_id"), "_n_blocks"), "customer_id"
    )
    tree_blocks = group_by_block(
        trees_df, F.explode(F.sequence(F.lit(0), F.col("_n_blocks") - 1)), "tree"
    )
    schema = df.withColumns({name: F.lit(None).cast("double") for name in names}).schema
    return row_blocks.cogroup(tree_blocks).applyInArrow(score_block, schema)


def _fit_in_tasks(
    df: DataFrame,
    models: Mapping[str, Forest | Boosting],
    features: Sequence[str],
    by: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Fit each *part* in one task: a per-core shard of a forest, or a small boosted model."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts, part_id_arrays = [], []
    for name, model in models.items():
        n_shards = min(cores, model.n_trees) if isinstance(model, Forest) else 1
        parts += [
            (name, range(shard, model.n_trees, n_shards)) for shard in range(n_shards)
        ]
        is_used = _is_small_segment(by)
        if isinstance(model, Forest):
            is_used = _is_sampled(settings.max_forest_rows)
        part_ids = F.sequence(F.lit(len(parts) - n_shards), F.lit(len(parts) - 1))
        part_id_arrays.append(F.when(is_used, part_ids).otherwise(F.array()))

    def fit_part(examples: pa.Table) -> pa.Table:
        name, tree_ids = parts[examples["_part"][0].as_py()]
        model = models[name]
        examples = _sort_by_sample_key(examples)
        if isinstance(model, Forest):
            sample = examples[: settings.max_forest_rows]
            labels = np.asarray(sample["will_return"])
            trees = model.grow(
                _to_feature_matrix(sample, features), labels, settings.seed, tree_ids
            )
        else:
            trainer = _init_trainer(
                model, examples, features, examples["_rate"][0].as_py()
            )
            train_in_memory(
                trainer,
                _to_feature_matrix(examples, features),
                np.asarray(examples["will_return"]),
            )
            trees = trainer.trees()
        return _trees_to_table(examples.select(by), name, model, tree_ids, list(trees))

    tree_columns = (
        "'' model",
        "0 tree",
        "true is_log_odds",
        "array(0S) feature",
        "array(0D) value",
    )
    schema = df.selectExpr(*by, *tree_columns).schema.toNullable()
    replicated_df = df.withColumn("_part", F.explode(F.concat(*part_id_arrays)))
    return _group_by_segment_part(replicated_df, by).applyInArrow(fit_part, schema)


def _fit_distributed(
    df: DataFrame,
    models: Mapping[str, Boosting],
    features: Sequence[str],
    by: Sequence[str],
) -> Iterator[DataFrame]:
    spark, join_keys = df.sparkSession, [*by, "_n"]
    schema = df.selectExpr(*join_keys, "_rate", "0 AS _segment_no").schema
    for segments in iter_row_batches(
        df.select(*join_keys, "_rate").distinct(), SEGMENTS_PER_PASS
    ):
        lookup_df = create_small_dataframe(
            spark, [(*row, i) for i, row in enumerate(segments)], schema
        )
        batch_df = broadcast_join(df, lookup_df.drop("_rate"), join_keys)
        columns = ["_segment_no", "will_return", *features]
        sample_df = batch_df.filter(_is_sampled(THRESHOLD_SAMPLE_ROWS)).select(
            *columns, "_draw"
        )
        base_rates = [segment["_rate"] for segment in segments]
        trainers = _init_trainers_in_tasks(
            sample_df, list(models.values()), features, base_rates
        )
        with BinnedRows(batch_df.select(columns), trainers, len(models)) as binned:
            grow_across_tasks(trainers, binned)
        segment_table = lookup_df.toArrow().sort_by("_segment_no")
        tables = [
            _trees_to_table(
                segment_table[i:].select(by),
                name,
                t.model,
                range(t.model.n_trees),
                t.trees(),
            )
            for (i, name), t in zip(product(range(len(segments)), models), trainers)
        ]
        yield checkpoint_dataframe(spark.createDataFrame(pa.concat_tables(tables)))


def _is_small_segment(by: Sequence[str]) -> Column:
    """Check if a segment fits in one task. Always false without ``by``, to avoid a serial fit."""
    return F.col("_n") <= (MAX_ROWS_BOOSTED_IN_MEMORY if by else 0)


def _is_sampled(limit: int) -> Column:
    """Match slightly more than ``limit`` rows per segment, taking the lowest sample keys."""
    return F.col("_draw") * F.col("_n") < 1.1 * limit + 100


def _sort_by_sample_key(examples: pa.Table) -> pa.Table:
    return examples.sort_by([("_draw", "ascending"), ("will_return", "ascending")])


def _init_trainer(
    model: Boosting, examples: pa.Table, features: Sequence[str], base_rate: float
) -> BoostingTrainer:
    sample = _to_feature_matrix(examples[:THRESHOLD_SAMPLE_ROWS], features)
    return BoostingTrainer(model, sample, base_rate)


def _init_trainers_in_tasks(
    sample_df: DataFrame,
    models: Sequence[Boosting],
    features: Sequence[str],
    base_rates: Sequence[float],
) -> list[BoostingTrainer]:
    """Create trainers ordered by segment, then model. Only split thresholds reach the driver."""

    def compute_thresholds(examples: pa.Table) -> pa.Table:
        sample = _to_feature_matrix(
            _sort_by_sample_key(examples)[:THRESHOLD_SAMPLE_ROWS], features
        )
        packed = pa.array([[model.thresholds(sample).tobytes() for model in models]])
        return examples.select(["_segment_no"])[:1].append_column("thresholds", packed)

    segments = sample_df.repartitionById(len(base_rates), "_segment_no").groupBy(
        "_segment_no"
    )
    threshold_rows = segments.applyInArrow(
        compute_thresholds, "_segment_no int, thresholds array<binary>"
    ).collect()
    return [
        BoostingTrainer.at_thresholds(
            model,
            np.frombuffer(packed).reshape(len(features), -1),
            base_rates[segment_no],
        )
        for segment_no, thresholds in sorted(threshold_rows)
        for model, packed in zip(models, thresholds)
    ]


def _group_by_segment_part(df: DataFrame, by: Sequence[str]) -> GroupedData:
    """Group by segment and ``_part``, distributing each segment's parts across tasks."""
    spark = df.sparkSession
    n_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    task_id = F.pmod(
        F.hash(F.lit(0), *by) % n_tasks + F.col("_part"), F.lit(n_tasks)
    ).cast("int")
    partitioned_df = df.withColumn("_task", task_id).repartitionById(n_tasks, "_task")
    return partitioned_df.groupBy("_task", "_part", *by)


def _to_feature_matrix(table: pa.Table, features: Sequence[str]) -> np.ndarray:
    return np.array([np.asarray(table[name], float) for name in features])


def _trees_to_table(
    segment: pa.Table,
    name: str,
    model: Forest | Boosting,
    tree_ids: range,
    trees: list[Tree],
) -> pa.Table:
    return pa.table(
        {
            **{
                key: pa.repeat(segment[key][0], len(trees))
                for key in segment.column_names
            },
            "model": [name] * len(trees),
            "tree": pa.array(tree_ids, pa.int32()),
            "is_log_odds": [isinstance(model, Boosting)] * len(trees),
            "feature": [tree.feature.astype(np.int16) for tree in trees],
            "value": [tree.value for tree in trees],
        }
    )


def _predict_probabilities(
    tree_table: pa.Table, model_name: str, values: np.ndarray
) -> pa.Array:
    """Predict probabilities with one model. Trees are read zero-copy because forests are large."""
    index = tree_table.select(["model", "tree"]).append_column(
        "row", [np.arange(len(tree_table))]
    )
    model_rows = (
        index.filter(pc.field("model") == model_name).sort_by("tree")["row"].to_pylist()
    )
    if not model_rows:
        return pa.nulls(values.shape[1], pa.float64())
    trees = [
        Tree(*(tree_table[field][row].values.to_numpy() for field in Tree._fields))
        for row in model_rows
    ]
    scores = np.empty(values.shape[1])
    for start in range(0, len(scores), ROWS_SCORED_AT_ONCE):
        batch = slice(start, start + ROWS_SCORED_AT_ONCE)
        batch_values = np.ascontiguousarray(values[:, batch])
        scores[batch] = sum(tree.predict(batch_values) for tree in trees)
    is_log_odds = tree_table["is_log_odds"][model_rows[0]].as_py()
    return pa.array(
        0.5 + 0.5 * np.tanh(scores / 2) if is_log_odds else scores.round(12)
    )
