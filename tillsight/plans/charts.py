"""Export the data for a study's charts. Rendering is left to a plotting tool."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillsight.operators import profiles, statistics
from tillsight.operators.outliers import box_plots
from tillsight.operators.rfmt import AMOUNTS, FEATURES
from tillsight.plans.exploration import HISTOGRAM_BINS
from tillsight.plans.study import Study
from tillsight.runtime import run_concurrently
from tillsight.sources.outputs import Outputs


def save_chart_data(study: Study, outputs: Outputs) -> None:
    """Export chart data for the purchase line and feature distributions and for the clusters."""
    purchases = study.purchases
    segmentation = study.segmentation
    capped = segmentation.customers
    builders = {
        "chart_amount_boxes": partial(
            box_plots, purchases.clean, AMOUNTS, before="clean"
        ),
        "chart_feature_boxes": partial(box_plots, purchases.features, FEATURES),
        "chart_histograms": partial(
            statistics.histograms, capped, FEATURES, HISTOGRAM_BINS
        ),
        "chart_densities": partial(statistics.densities, capped, FEATURES),
        "chart_correlations": partial(statistics.correlations, capped, FEATURES),
        "chart_scatter": segmentation.scatter,
        "chart_heatmap": partial(profiles.heatmap, segmentation.members(), FEATURES),
    }
    if segmentation.elbow:
        builders["chart_elbow"] = partial(segmentation.elbow.to_frame, outputs.spark)

    def export_chart(name: str, build: Callable[[], DataFrame]) -> None:
        outputs.export(name, build())

    run_concurrently(
        outputs.spark, *(partial(export_chart, *chart) for chart in builders.items())
    )
