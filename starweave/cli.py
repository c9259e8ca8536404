"""Command-line interface for the file-based batch jobs."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starweave.jobs.holdout import run_holdout_split
from starweave.jobs.prediction import (
    PredictionRun,
    run_als,
    run_item_based,
    run_user_based,
)
from starweave.jobs.similar_pairs import run_jaccard_pairs
from starweave.models import als, item_based, user_based
from starweave.models.factors import AlsSettings
from starweave.session import build_session
from starweave.sources.archive import archive_files
from starweave.sources.delimited import MalformedLineError, validate_rating_lines


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        return options.run(build_session(f"starweave {options.job}"), options)
    except MalformedLineError as error:
        parser.exit(1, f"{error}\n")


def _run_user_based_command(spark: SparkSession, options: argparse.Namespace) -> int:
    paths = options.train, options.test, options.output
    return _report_metrics(
        run_user_based(
            spark, *paths, options.neighbors, options.max_overlap, options.strict
        )
    )


def _run_item_based_command(spark: SparkSession, options: argparse.Namespace) -> int:
    paths = options.train, options.test, options.output
    threshold = None if options.rank_long_histories else 1.0
    return _report_metrics(
        run_item_based(
            spark,
            *paths,
            options.neighbors,
            options.max_overlap,
            threshold,
            options.strict,
        )
    )


def _run_als_command(spark: SparkSession, options: argparse.Namespace) -> int:
    paths = options.train, options.test, options.output
    settings = AlsSettings(
        options.rank, options.iterations, options.penalty, options.seed
    )
    return _report_metrics(
        run_als(spark, *paths, settings, options.solver, options.strict)
    )


def _run_similar_pairs_command(spark: SparkSession, options: argparse.Namespace) -> int:
    pairs = run_jaccard_pairs(
        spark, options.ratings, options.output, options.threshold, options.strict
    )
    print(f"{pairs.count()} similar pairs")
    return 0


def _split(spark: SparkSession, options: argparse.Namespace) -> int:
    paths = options.ratings, f"{options.output}/train", f"{options.output}/test"
    counts = dict(
        run_holdout_split(spark, *paths, options.one_in, options.strict)
        .groupBy("split")
        .count()
        .collect()
    )
    print(f"{counts.get('train', 0)} training and {counts.get('test', 0)} test ratings")
    return 0


def _run_validate_command(spark: SparkSession, options: argparse.Namespace) -> int:
    invalid_files = (
        validate_rating_lines(archive_files(spark, options.ratings))
        .filter("NOT passes")
        .orderBy("file_name")
    )
    exit_code = 0
    for file in invalid_files.toLocalIterator():
        n_malformed = file.n_short + file.n_empty_id + file.n_bad_stars
        print(
            f"{file.file_name}:{file.first_bad_line}: the first of {n_malformed} malformed lines"
        )
        exit_code = 1
    return exit_code


def _report_metrics(run: PredictionRun) -> int:
    print(f"RMSE {run.rmse} over {run.n} test ratings")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starweave",
        description="Jobs over files of user_id,business_id,stars lines.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(name: str, run, summary: str, *inputs: str) -> argparse.ArgumentParser:
        job = subparsers.add_parser(
            name, help=summary, formatter_class=argparse.ArgumentDefaultsHelpFormatter
        )
        job.set_defaults(run=run)
        for path in inputs:
            job.add_argument(path, help="a rating file, a pattern or a folder")
        if run is not _run_validate_command:
            job.add_argument(
                "output",
                help="the folder for the results; an earlier run's results are replaced",
            )
            job.add_argument(
                "--strict", action="store_true", help="fail on a malformed line"
            )
        return job

    for name, run, model, summary in (
        (
            "user-based",
            _run_user_based_command,
            user_based,
            "predict from similar users",
        ),
        (
            "item-based",
            _run_item_based_command,
            item_based,
            "predict from similar businesses",
        ),
    ):
        job = add_job(name, run, summary, "train", "test")
        job.add_argument(
            "--neighbors",
            type=int,
            default=model.NEIGHBORS,
            help="neighbours per prediction",
        )
        job.add_argument(
            "--max-overlap",
            type=int,
            default=model.MAX_OVERLAP,
            help="shared ratings per similarity",
        )
    subparsers.choices["item-based"].add_argument(
        "--rank-long-histories",
        action="store_true",
        help="also predict for users with at least NEIGHBORS ratings",
    )

    job, defaults = (
        add_job(
            "als", _run_als_command, "predict from a factor model", "train", "test"
        ),
        AlsSettings(),
    )
    job.add_argument(
        "--rank", type=int, default=defaults.rank, help="features per user and business"
    )
    job.add_argument(
        "--iterations",
        type=int,
        default=defaults.iterations,
        help="passes over both sides",
    )
    job.add_argument(
        "--penalty",
        type=float,
        default=defaults.penalty,
        help="regularisation per rating",
    )
    job.add_argument(
        "--seed", type=int, default=defaults.seed, help="seed of the start values"
    )
    job.add_argument(
        "--solver", choices=als.SOLVERS, default=als.JOINS, help="how to run the fit"
    )

    job = add_job(
        "similar-pairs",
        _run_similar_pairs_command,
        "find businesses with mostly the same raters",
        "ratings",
    )
    job.add_argument(
        "--threshold", type=float, default=0.5, help="lowest Jaccard similarity to list"
    )
    job = add_job(
        "split", _split, "cut ratings into training and test files", "ratings"
    )
    job.add_argument(
        "--one-in",
        type=int,
        default=5,
        help="hold out one in so many of each user's ratings",
    )
    add_job(
        "validate",
        _run_validate_command,
        "name the files that would fail a strict load",
        "ratings",
    )
    return parser
