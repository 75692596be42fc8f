"""Test the CLI, including end-to-end study runs from delimited files."""

from itertools import groupby, product

import pytest

from tests.odd_tables import HEADER, build_edge_case_tables
from tests.support import assert_same_rows, run_sql, write_tables
from tillsight.cli import available_jobs, main
from tillsight.operators.models.experiments import MODEL_TYPES
from tillsight.plans import customers_sql, lines_sql, profiling_sql, study_models
from tillsight.plans.full_run import APPROACHES
from tillsight.settings import Settings
from tillsight.sources.outputs import Outputs


def test_list_includes_jobs_and_excludes_helpers(capsys):
    main(["list"])
    names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {"load_exports", "kmeans_segments", "resume_study", "stream_rfmt"} <= names
    assert not names & {"run_stages", "read_table", "clean_with_report"}


def test_describe_prints_documentation_for_every_job(capsys):
    for name in available_jobs():
        main(["describe", name])
        assert len(capsys.readouterr().out.splitlines()) >= 3, name


def test_run_saves_result_when_job_writes_no_output(spark, odd_dir, tmp_path, capsys):
    main(["run", "segment_sizes", "--data", odd_dir, "--output", str(tmp_path)])
    assert "n_customers" in capsys.readouterr().out
    saved_df = Outputs(spark, str(tmp_path)).read("segment_sizes")
    assert_same_rows(saved_df, run_sql(profiling_sql.SEGMENT_SIZES, odd_dir))


@pytest.mark.parametrize(
    "arguments",
    [
        "no_job",
        "knn_graph --clusters 0",
        "knn_graph --conf key",
        "knn_graph --interval 1m",
        "segment_sizes --leak-free",
        "fuzzy_segments --fuzzifiers 2 3",
        "named_cluster_profiles --order-by luck",
    ],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        main(["run", *arguments.split(), "--data", "in", "--output", "out"])
    assert "usage" in capsys.readouterr().err


def test_study_runs_end_to_end(spark, odd_dir, tmp_path, reports):
    for name, rows in groupby(
        build_edge_case_tables()["export_lines"], key=lambda row: row[0]
    ):
        (tmp_path / name).write_bytes("\n".join(text for *_, text in rows).encode())
    main(
        [
            "study",
            f"{tmp_path}/*.csv",
            f"--output={tmp_path}/out",
            "--seed=7",
            "--chart-data",
        ]
    )

    def read_output(name):
        return Outputs(spark, f"{tmp_path}/out").read(name)

    clean_rows = (
        run_sql(lines_sql.CLEAN_EXPORTS, odd_dir).drop_columns("invoice_ts").to_pylist()
    )
    lines_dir = write_tables(
        tmp_path, invoice_lines=[tuple(row.values()) for row in clean_rows]
    )
    features = run_sql(customers_sql.CUSTOMER_FEATURES, lines_dir)
    targets = run_sql(customers_sql.REPURCHASE_TARGETS, lines_dir)
    assert_same_rows(read_output("rfmt_features"), features)
    assert_same_rows(read_output("train_data").select(targets.column_names), targets)

    comparison = (
        read_output("approach_comparison")
        .toPandas()
        .set_index(["approach", "model_type"])
    )
    assert sorted(comparison.index) == sorted(product(APPROACHES, MODEL_TYPES))
    expected_counts = [
        len(clean_rows),
        len(features),
        len(targets),
        sum(targets["will_return"].to_pylist()),
    ]
    actual_counts = comparison[["n_lines", "n_customers", "n_observed", "n_returned"]]
    assert (actual_counts == expected_counts).all(axis=None)

    settings = Settings(seed=7, n_clusters=int(comparison.k.iloc[0]))
    baseline_df = study_models.global_baseline(spark, lines_dir, settings=settings)
    assert_same_rows(read_output("results_global_baseline"), baseline_df)
    per_cluster_df = study_models.cluster_based_models_balanced(
        spark, lines_dir, settings=settings
    )
    assert_same_rows(read_output("results_cluster_based_smote"), per_cluster_df)
    mean_f1_scores = (
        per_cluster_df.toPandas()
        .groupby(["clustering", "model_type"])
        .f1_score.mean()
        .dropna()
    )
    for (clustering, model_type), mean_f1 in mean_f1_scores.items():
        assert comparison.f1_score[
            f"{clustering} + Balanced", model_type
        ] == pytest.approx(mean_f1)

    for name in (
        "clustered_customers",
        "cluster_metrics",
        "results_global_baseline_smote",
    ):
        assert not read_output(name).isEmpty()
    assert (
        read_output("chart_elbow").where("is_chosen").first().k == settings.n_clusters
    )
    assert read_output("chart_scatter").count() == len(features)
    assert read_output("chart_histograms").toPandas().n.sum() == 2 * 4 * len(features)
    quartiles_df = read_output("chart_amount_boxes").select(
        "stage", "column_name", "q1", "q2", "q3"
    )
    expected = run_sql(lines_sql.IQR_OUTLIER_COUNTS, lines_dir)
    assert_same_rows(quartiles_df, expected.select(quartiles_df.columns))
    for title in (
        "cleaning rule",
        "Customer features",
        "Confusion matrix",
        "cluster profiles",
    ):
        assert title in reports.text


def test_study_supports_iso_dates_and_non_default_profile_method(spark, tmp_path):
    dates = [f"2023-0{1 + n % 5}-1{n % 9} 10:00" for n in range(70)]
    lines = [
        f"{n};A;mug;{1 + n % 7};{date};2;{n % 23};X" for n, date in enumerate(dates)
    ]
    (tmp_path / "iso.csv").write_text("\n".join([HEADER, *lines]))
    options = [
        f"--output={tmp_path}/out",
        "--date-format=yyyy-MM-dd HH:mm",
        "--method=fuzzy",
    ]
    main(["study", f"{tmp_path}/iso.csv", *options])
    outputs = Outputs(spark, f"{tmp_path}/out")
    assert outputs.read("approach_comparison").first().n_lines == 70
    sizes_df = outputs.read("clustered_customers").groupBy("fuzzy_cluster").count()
    profiles_df = outputs.read("cluster_profiles").select("cluster", "n")
    assert set(profiles_df.collect()) == set(sizes_df.collect())


def test_methods_segment_names_and_sort_order_are_configurable(
    spark, odd_dir, tmp_path
):
    options = "--methods kmeans --names Tiny Small --order-by n --ascending".split()
    main(
        [
            "run",
            "named_cluster_profiles",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path),
            *options,
        ]
    )
    saved_df = Outputs(spark, str(tmp_path)).read("named_cluster_profiles")
    profiles = saved_df.orderBy("order_no").toPandas()
    assert set(profiles.algorithm) == {"K-Means"} and profiles.n.is_monotonic_increasing
    assert profiles.segment_name.tolist() == [
        "Tiny",
        "Small",
        *map(str, profiles.cluster[2:]),
    ]
