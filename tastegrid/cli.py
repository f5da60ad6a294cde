"""Run any job from the command line. Options are derived from the job function's signature."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tastegrid.plans import (
    datasets,
    ingest,
    promotion,
    report,
    serving,
    study,
    training,
    upkeep,
)
from tastegrid.plans.current_ratings import upsert_events
from tastegrid.session import build_session
from tastegrid.sources.folders import Folder
from tastegrid.streaming import feeds, ratings, scoring
from tastegrid.streaming.ingest import start_ingest

BATCH_JOBS = {
    "ingest-ratings": ingest.ingest_ratings,
    "ingest-movies": ingest.ingest_movies,
    "load-archive": ingest.load_archive,
    "prepare-holdout": datasets.prepare_holdout,
    "prepare-tuning-sets": datasets.prepare_tuning_sets,
    "return-cold-rows": datasets.return_cold_rows,
    "audit": report.write_audit,
    "report": report.write_report,
    "guess-at-random": training.guess_at_random,
    "train-additive": training.train_additive,
    "tune-additive": training.tune_additive,
    "compare-additive": training.compare_additive,
    "factorize": training.factorize,
    "tune-factorization": training.tune_factorization,
    "search-factorization": training.search_factorization,
    "sweep-factorization": training.sweep_factorization,
    "train-hybrid": training.train_hybrid,
    "train-final-model": training.train_final_model,
    "select-model": study.select_model,
    "final-study": study.run_final_study,
    "whole-study": study.run_whole_study,
    "score-requests": serving.score_requests,
    "recommend": serving.write_recommendations,
    "evaluate-recommendations": serving.evaluate_recommendations,
    "similar-movies": serving.write_similar_movies,
    "fold-in-users": serving.fold_in_users,
    "retrain-and-promote": promotion.retrain_and_promote,
    "upsert-events": upsert_events,
    "merge-catalogue": upkeep.merge_catalogue,
    "refresh-effects": upkeep.refresh_effects,
}
STREAMING_JOBS = {
    "stream-ingest": start_ingest,
    "stream-latest-ratings": ratings.start_latest_ratings,
    "stream-weekly-ratings": ratings.start_weekly_ratings,
    "stream-item-effects": ratings.start_item_effects,
    "stream-top-movies": ratings.start_top_movies,
    "stream-scoring": scoring.start_scoring,
    "stream-error-monitor": scoring.start_error_monitor,
}
JOBS = BATCH_JOBS | STREAMING_JOBS
FEEDS = {"events": feeds.event_stream, "requests": feeds.request_stream}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its output path."""
    options = vars(build_parser().parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session()
    job = JOBS[options["job"]]
    is_streaming = options["job"] in STREAMING_JOBS

    def resolve_argument(parameter: inspect.Parameter) -> object:
        name = parameter.name
        if parameter.annotation is SparkSession:
            return spark
        if parameter.annotation is not DataFrame:
            return _get_option_value(name, parameter.default, options)
        if options[name] is None:
            return None
        if is_streaming and name in FEEDS:
            return FEEDS[name](spark, options[name])
        return spark.read.parquet(options[name])

    result = job(
        **{
            parameter.name: resolve_argument(parameter)
            for parameter in _get_job_parameters(job)
        }
    )
    if is_streaming:
        result.awaitTermination()
    folder = result.result if isinstance(result, study.FinalStudy) else result
    print(folder.path if isinstance(folder, Folder) else options["output"])


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tastegrid", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            if parameter.annotation is SparkSession:
                continue
            if (
                parameter.annotation is DataFrame
                or parameter.default is parameter.empty
            ):
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    _to_cli_flag(parameter.name), required=required, metavar="PATH"
                )
            else:
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, treating ``DataFrame | None`` as an optional DataFrame."""
    return [
        (
            parameter.replace(annotation=DataFrame, default=None)
            if parameter.annotation == DataFrame | None
            else parameter
        )
        for parameter in inspect.signature(job).parameters.values()
    ]


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if dataclasses.is_dataclass(default):
        for field, value in vars(default).items():
            _add_option(parser, f"{name}_{field}", value)
        return
    sample_value, nargs = (
        (default[0], "+") if isinstance(default, tuple) else (default, None)
    )
    value_type = str if sample_value is None else type(sample_value)
    parser.add_argument(
        _to_cli_flag(name),
        type=value_type,
        nargs=nargs,
        default=default,
        metavar=value_type.__name__.upper(),
        help="default: %(default)s",
    )


def _get_option_value(name: str, default: object, options: dict) -> object:
    if dataclasses.is_dataclass(default):
        fields = {
            key: _get_option_value(f"{name}_{key}", value, options)
            for key, value in vars(default).items()
        }
        return dataclasses.replace(default, **fields)
    return tuple(options[name]) if isinstance(default, tuple) else options[name]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
