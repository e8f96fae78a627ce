"""Run a built-in job, or a study of your own table, from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tastevin.functions.numeric import quoted
from tastevin.operators.prepare import with_label
from tastevin.operators.sampling import SEED
from tastevin.plans import (
    classifiers,
    evaluation,
    folders,
    ingest,
    neighbors,
    orders,
    preparation,
    profiling,
    scoring,
    studies,
)
from tastevin.runtime import build_session
from tastevin.sources.outputs import job_outputs
from tastevin.streaming import jobs as streams
from tastevin.study import (
    RESERVED_COLUMNS,
    DEFAULT_TUNING_CONFIGS,
    TEST_FRACTION,
    write_model_comparison,
    write_data_profile,
    run_study,
    score_with_best_model,
)

_JOB_MODULES = (
    studies,
    ingest,
    profiling,
    preparation,
    classifiers,
    neighbors,
    scoring,
    evaluation,
    orders,
    streams,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}
_COMMANDS = JOBS | {name: getattr(folders, name) for name in folders.__all__}
# Maps each job parameter to its command-line argument and argparse options.
_ARGUMENTS = {
    "data_dir": ("data_dir", {"help": "folder with one <table>.parquet per table"}),
    "red_dir": ("red_dir", {"help": "folder with the files of red wines"}),
    "white_dir": ("white_dir", {"help": "folder with the files of white wines"}),
    "out_dir": (
        "--out",
        {"dest": "out_dir", "help": "folder for the job's tables and reports"},
    ),
    "threshold": ("--threshold", {"type": float, "help": "least grade of class 1"}),
    "thresholds": (
        "--thresholds",
        {"type": int, "nargs": "+", "help": "least grades of class 1"},
    ),
    "test_share": (
        "--test-share",
        {"type": float, "help": "share of the rows kept for testing"},
    ),
    "seed": (
        "--seed",
        {"type": int, "help": "seed of the split, the folds and the training"},
    ),
}


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command-line arguments."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit names one"
    )
    common_parser.add_argument(
        "--conf", action="append", default=[], metavar="KEY=VALUE"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    parser = argparse.ArgumentParser(prog="tastevin", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    study_parser = subparsers.add_parser(
        "study", parents=[common_parser], help="Study any Parquet table."
    )
    study_parser.add_argument("table", help="Parquet file or folder")
    study_parser.add_argument(
        "--key", required=True, help="column with a unique integer per row"
    )
    study_parser.add_argument(
        "--features", required=True, nargs="+", help="numeric columns"
    )
    study_parser.add_argument(
        "--target", required=True, help="column that the label is made from"
    )
    study_parser.add_argument(
        "--threshold", required=True, type=float, help="least target of class 1"
    )
    study_parser.add_argument(
        "--models",
        nargs="+",
        choices=DEFAULT_TUNING_CONFIGS,
        default=DEFAULT_TUNING_CONFIGS,
    )
    study_parser.add_argument(
        "--out", required=True, help="folder for tables and reports"
    )
    _add_argument(study_parser, "test_share", TEST_FRACTION)
    _add_argument(study_parser, "seed", SEED)

    score_parser = subparsers.add_parser(
        "score", parents=[common_parser], help="Score with a study's winner."
    )
    score_parser.add_argument("study", help="output folder of a finished study")
    score_parser.add_argument(
        "table", help="Parquet file or folder with the study's features"
    )
    score_parser.add_argument("--save", help="new Parquet folder for the whole result")

    for name, job in _COMMANDS.items():
        description = inspect.getdoc(job)
        parameters = _get_job_parameters(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        for parameter in parameters.values():
            _add_argument(job_parser, parameter.name, parameter.default)
        if "out_dir" not in parameters:
            job_parser.add_argument(
                "--save", help="new Parquet folder for the whole result"
            )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job and return its result."""
    if args.job == "study":
        return _run_custom_study(spark, args)
    if args.job == "score":
        result = score_with_best_model(spark.read.parquet(args.table), args.study)
    else:
        job = _COMMANDS[args.job]
        result = job(
            spark, **{name: getattr(args, name) for name in _get_job_parameters(job)}
        )
    if getattr(args, "save", None):
        result.write.parquet(args.save)
        return spark.read.parquet(args.save)
    return result


def main(argv: Sequence[str] | None = None) -> None:
    """Start a Spark session, run a job and print the first rows of its result."""
    args = parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tastevin").setLevel(logging.INFO)
    with build_session(
        args.master, dict(pair.split("=", 1) for pair in args.conf)
    ) as spark:
        run(spark, args).show(args.rows, truncate=False)


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    _, *job_parameters = inspect.signature(job).parameters.items()
    return dict(job_parameters)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: str, default: object
) -> None:
    flag, kwargs = _ARGUMENTS[parameter]
    parser.add_argument(flag, default=default, **kwargs)


def _run_custom_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    labelled = with_label(spark.read.parquet(args.table), args.target, args.threshold)
    features = [
        f"{name}_" if name.lower() in RESERVED_COLUMNS else name
        for name in args.features
    ]
    df = labelled.select(*map(quoted, [args.key, "label", *args.features]))
    df = df.toDF("row_id", "label", *features)
    tuning_configs = {name: DEFAULT_TUNING_CONFIGS[name] for name in args.models}
    with job_outputs(spark, "study", args.out) as outputs:
        write_data_profile(df, features, outputs, args.features)
        study_args = (args.features, args.test_share, args.seed)
        return write_model_comparison(
            run_study(df, features, outputs, tuning_configs, *study_args), outputs
        )
