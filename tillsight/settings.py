"""Study settings and the defaults shared by all jobs."""

from dataclasses import dataclass

SEED = 42
N_CLUSTERS = 4
FORECAST_DAYS = 30
TEST_FRACTION = 0.2
GRAPH_NEIGHBOURS = 10
BANDWIDTH_QUANTILE = 0.2
MIN_K, MAX_K = 2, 10
FUZZIFIER = 2.0
FUZZY_TOLERANCE = 0.005
FUZZY_MAX_ITERATIONS = 1000
MAX_FOREST_ROWS = 100_000
METHODS = ("kmeans", "fuzzy", "spectral", "meanshift")


@dataclass(frozen=True)
class Settings:
    """Configurable parameters for a study run.

    Attributes:
        seed: Seed for all random operations; the same seed reproduces the same results.
        forecast_days: Length in days of the window in which a purchase counts as a repurchase.
        n_clusters: Number of clusters; with ``choose_k``, the fallback if there is no elbow.
        choose_k: Whether to select the number of clusters by the elbow method on the k-means cost.
        leak_free: Whether to cluster on the observation period only. By default clustering also
            uses the forecast window, and this leakage inflates the per-cluster models' metrics.
        test_share: Fraction of each segment's customers held out for testing.
        graph_neighbours: Neighbours per customer in spectral clustering, including the customer.
        bandwidth_quantile: Target fraction of customers within a mean-shift window.
        min_k: Minimum number of clusters on the elbow curve.
        max_k: Maximum number of clusters on the elbow curve.
        fuzzifier: Degree of overlap between fuzzy clusters; values near 1 approximate k-means.
        fuzzy_tolerance: Convergence threshold for the change in fuzzy c-means memberships.
        fuzzy_iterations: Maximum number of fuzzy c-means iterations.
        method: Clustering method used for profiling and for evaluating the selected model.
        max_forest_rows: Maximum labelled rows per segment used to train its forest. They are
            sampled at random, and every row is still scored.
    """

    seed: int = SEED
    forecast_days: int = FORECAST_DAYS
    n_clusters: int = N_CLUSTERS
    choose_k: bool = False
    leak_free: bool = False
    test_share: float = TEST_FRACTION
    graph_neighbours: int = GRAPH_NEIGHBOURS
    bandwidth_quantile: float = BANDWIDTH_QUANTILE
    min_k: int = MIN_K
    max_k: int = MAX_K
    fuzzifier: float = FUZZIFIER
    fuzzy_tolerance: float = FUZZY_TOLERANCE
    fuzzy_iterations: int = FUZZY_MAX_ITERATIONS
    method: str = "kmeans"
    max_forest_rows: int = MAX_FOREST_ROWS

    def __post_init__(self) -> None:
        if min(self.forecast_days, self.n_clusters, self.max_forest_rows) < 1:
            raise ValueError(
                "forecast_days, n_clusters and max_forest_rows must be at least 1"
            )
        if not 1 <= self.min_k < self.max_k:
            raise ValueError("min_k must be at least 1 and below max_k")
        if self.fuzzifier <= 1 or self.fuzzy_tolerance <= 0:
            raise ValueError("the fuzzifier must be above 1, and its tolerance above 0")
        if self.fuzzy_iterations < 1:
            raise ValueError("fuzzy_iterations must be at least 1")
        if self.method not in METHODS:
            raise ValueError(f"method must be one of {', '.join(METHODS)}")
        if self.graph_neighbours < 2:
            raise ValueError("graph_neighbours must be at least 2")
        if not (0 < self.test_share < 1 and 0 < self.bandwidth_quantile <= 1):
            raise ValueError(
                "test_share and bandwidth_quantile must lie between 0 and 1"
            )


DEFAULTS = Settings()
