"""Resumable pipeline that builds the training table in stages."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import rfmt
from tillsight.operators.clustering.segmentation import Segmentation
from tillsight.plans.lines import capped_lines
from tillsight.plans.study import select_observation_features, with_cluster_labels
from tillsight.reporting import log
from tillsight.runtime import checkpoint_dataframe, create_small_dataframe
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.outputs import Outputs


@dataclass(frozen=True)
class Stage:
    """A completed stage, with its output table and whether it was reused from a previous run."""

    name: str
    table: DataFrame
    reused: bool


def run_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> Iterator[Stage]:
    """Run the stages in order, skipping those already completed in ``output_dir``.

    Each stage reads only saved upstream tables and is marked complete only after its own table is
    written, so partial output from an interrupted stage is never read. Use a new output directory
    if the input changes. Resuming with different settings raises ``ValueError``.
    """
    outputs = Outputs(spark, output_dir)
    _require_same_settings(outputs, settings)
    stage_tables: dict[str, DataFrame] = {}

    def build_features() -> DataFrame:
        return rfmt.customer_features(
            checkpoint_dataframe(rfmt.customer_totals(stage_tables["capped_lines"]))
        )

    @cache
    def build_examples() -> DataFrame:
        cutoff = rfmt.forecast_cutoff(
            stage_tables["capped_lines"], settings.forecast_days
        )
        totals = checkpoint_dataframe(
            rfmt.customer_totals(stage_tables["capped_lines"], cutoff)
        )
        return rfmt.repurchase_examples(totals)

    def cluster_customers() -> DataFrame:
        customers = (
            select_observation_features(build_examples())
            if settings.leak_free
            else stage_tables["rfmt_features"]
        )
        return Segmentation.fit(customers, rfmt.FEATURES, settings=settings).table()

    stages = {
        "capped_lines": lambda: capped_lines(spark, data_dir),
        "rfmt_features": build_features,
        "clustered_customers": cluster_customers,
        "train_data_export": lambda: with_cluster_labels(
            build_examples(), stage_tables["clustered_customers"]
        ),
    }
    for name, compute in stages.items():
        reused = outputs.has(name)
        stage_tables[name] = (
            outputs.read(name) if reused else outputs.save(name, compute())
        )
        log.info("Stage %s: %s", name, "reused" if reused else "computed")
        yield Stage(name, stage_tables[name], reused)


def resume_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the training table, saving each stage, or resume an interrupted run.

    Returns one row per stage with its row count, customer count and whether its table was
    ``reused`` from ``output_dir``. See ``run_stages`` for when a stage is considered complete.
    """
    summaries = [
        stage.table.agg(
            F.lit(stage.name).alias("stage"),
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage.reused).alias("reused"),
            F.count("*").alias("n_rows"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
        for stage_no, stage in enumerate(
            run_stages(spark, data_dir, output_dir, settings), start=1
        )
    ]
    return reduce(lambda acc, df: acc.union(df), summaries)


def _require_same_settings(outputs: Outputs, settings: Settings) -> None:
    table_name = "stage_settings"
    if not outputs.has(table_name):
        outputs.save(
            table_name,
            create_small_dataframe(
                outputs.spark, [(repr(settings),)], "settings string"
            ),
        )
    elif (previous_settings := outputs.read(table_name).first().settings) != repr(
        settings
    ):
        raise ValueError(
            f"the stages in {outputs.folder} were started with {previous_settings}"
        )
