"""Command-line interface: ``python -m tillsight list | describe | run | study``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans import (
    clusters,
    customers,
    evaluation,
    exploration,
    full_run,
    lines,
    profiling,
    resumable,
    study_clusters,
    study_models,
    training,
)
from tillsight.plans.study import PROFILE_METRICS
from tillsight.session import build_session
from tillsight.settings import DEFAULTS, METHODS, Settings
from tillsight.sources.exports import SEPARATOR
from tillsight.sources.outputs import Outputs
from tillsight.streaming import jobs as streams

JOB_MODULES = (
    lines,
    customers,
    exploration,
    clusters,
    training,
    evaluation,
    profiling,
    study_clusters,
    study_models,
    full_run,
    resumable,
    streams,
)

SETTING_OPTIONS = {
    "seed": (["--seed"], "decides every random choice"),
    "forecast_days": (
        ["--forecast-days"],
        "days in which a purchase counts as a return",
    ),
    "n_clusters": (
        ["--clusters", "--fallback-k"],
        "clusters; in a study, if there is no elbow",
    ),
    "choose_k": (
        ["--choose-k"],
        "take the number of clusters from the elbow, as a study does",
    ),
    "leak_free": (["--leak-free"], "cluster on the observation period alone"),
    "test_share": (["--test-share"], "share of each segment that is held out"),
    "graph_neighbours": (["--graph-neighbours"], "neighbours in spectral clustering"),
    "bandwidth_quantile": (
        ["--bandwidth-quantile"],
        "share of customers in a mean-shift window",
    ),
    "min_k": (["--min-k"], "fewest clusters on the elbow curve"),
    "max_k": (["--max-k"], "most clusters on the elbow curve"),
    "fuzzifier": (["--fuzzifier"], "how much fuzzy clusters overlap"),
    "fuzzy_tolerance": (
        ["--fuzzy-tolerance"],
        "membership change at which fuzzy c-means stops",
    ),
    "fuzzy_iterations": (["--fuzzy-iterations"], "most iterations of fuzzy c-means"),
    "method": (["--method"], f"the clustering to profile: {', '.join(METHODS)}"),
    "max_forest_rows": (
        ["--max-forest-rows"],
        "most rows of a segment that a forest learns from",
    ),
}

# Job-specific options for ``run``, keyed by job parameter name.
JOB_OPTIONS = {
    "interval": {"help": 'keep a streaming job running, such as every "1 minute"'},
    "files": {
        "nargs": "+",
        "help": "the export files or patterns to load, within the data folder",
    },
    "separator": {"help": "the character between their fields"},
    "date_formats": {
        "nargs": "+",
        "help": 'their accepted dates, such as "yyyy-MM-dd HH:mm"',
    },
    "fuzzifiers": {"nargs": "+", "type": float, "help": "the fuzzifiers to compare"},
    "methods": {
        "nargs": "+",
        "choices": METHODS,
        "help": "the clusterings to name and profile",
    },
    "names": {"nargs": "+", "help": "the names of their clusters, in display order"},
    "order_by": {
        "choices": PROFILE_METRICS,
        "help": "the figure that gives the display order",
    },
    "ascending": {
        "action": "store_const",
        "const": True,
        "help": "show its lowest value first",
    },
}


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs: public functions that map a session and a data directory to a DataFrame."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in available_jobs().items():
            print(f"{name:<31}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "describe":
        print(inspect.getdoc(available_jobs()[args.job]))
        return

    try:
        settings = Settings(**{name: getattr(args, name) for name in SETTING_OPTIONS})
    except ValueError as error:
        parser.error(str(error))
    if args.command == "run":
        parameters = inspect.signature(available_jobs()[args.job]).parameters
        for name in _get_job_arguments(args, settings):
            if name not in parameters:
                parser.error(f"{args.job} takes no {name}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))

    if args.command == "study":
        result = full_run.run_study(
            spark,
            args.files,
            args.separator,
            args.output,
            settings,
            args.chart_data,
            args.date_format,
        )
    else:
        result = _run_job(spark, args, settings)
    result.show(args.show, truncate=False)


def _run_job(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run a job with its CLI options and save the result, unless it writes its own output."""
    job = available_jobs()[args.job]
    kwargs = _get_job_arguments(args, settings)
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, args.data, output_dir=args.output, **kwargs)
    return Outputs(spark, args.output).save(args.job, job(spark, args.data, **kwargs))


def _get_job_arguments(
    args: argparse.Namespace, settings: Settings
) -> dict[str, object]:
    """Return the job keyword arguments that were set on the command line."""
    kwargs = {
        name: value
        for name in JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    return kwargs if settings == DEFAULTS else {"settings": settings, **kwargs}


def _pair(text: str) -> list[str]:
    if "=" not in text:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return text.split("=", 1)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output", required=True, help="the folder for the result tables"
    )
    common_parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_pair,
        help="a Spark option as KEY=VALUE",
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    for name, (flags, description) in SETTING_OPTIONS.items():
        default = getattr(DEFAULTS, name)
        kwargs = (
            {"action": "store_true"} if default is False else {"type": type(default)}
        )
        help_text = f"{description} (default: {default})"
        common_parser.add_argument(
            *flags, dest=name, default=default, help=help_text, **kwargs
        )

    parser = argparse.ArgumentParser(
        prog="tillsight",
        description="Customer segmentation and repurchase prediction on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    describe = subparsers.add_parser("describe", help="say what one job returns")
    describe.add_argument("job", choices=available_jobs(), metavar="job")

    run = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job on a data folder"
    )
    run.add_argument(
        "job", choices=available_jobs(), metavar="job", help="see the command list"
    )
    run.add_argument("--data", required=True, help="the folder of the input tables")
    for name, option_kwargs in JOB_OPTIONS.items():
        run.add_argument(f"--{name.replace('_', '-')}", **option_kwargs)

    study = subparsers.add_parser(
        "study", parents=[common_parser], help="run everything on export files"
    )
    study.add_argument("files", nargs="+", help="delimited files, folders or patterns")
    study.add_argument(
        "--separator", default=SEPARATOR, help="the character between fields"
    )
    study.add_argument(
        "--date-format", help='a Spark pattern, such as "yyyy-MM-dd HH:mm:ss"'
    )
    study.add_argument(
        "--chart-data", action="store_true", help="save the tables behind charts"
    )
    return parser
