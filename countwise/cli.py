"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from countwise import queries
from countwise.plans import (
    classification,
    maintenance,
    preparation,
    release,
    training,
    workflow,
)
from countwise.session import build_session
from countwise.sources.files import Paths
from countwise.sources.tables import write_table
from countwise.streaming import classification as classifying_streams
from countwise.streaming import training as training_streams
from countwise.streaming import verification as verifying_streams
from countwise.streaming.arrivals import LineStreamSource


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a directory of tables and optionally write the result."""
    result = queries.get_query(name)(spark, data_dir)
    return write_table(result, output) if output else result


JOBS: dict[str, Callable[..., DataFrame | StreamingQuery]] = {
    "run": workflow.train_classify_tally,
    "convert": preparation.convert_commas,
    "load": preparation.load_records,
    "count-classes": training.count_classes,
    "count-attributes": training.count_attributes,
    "probabilities": training.build_probabilities,
    "train": training.train,
    "train-smoothed": training.train_smoothed,
    "train-position-free": training.train_position_free,
    "classify": classification.classify,
    "classify-listed": classification.classify_listed,
    "predict": classification.predict,
    "label-table": classification.label_table,
    "tally": classification.tally_verdicts,
    "verify": classification.verify,
    "audit": classification.audit,
    "import-counts": maintenance.import_counts,
    "merge-delivery": maintenance.merge_delivery,
    "apply-fixes": maintenance.apply_fixes,
    "export-model": maintenance.export_model,
    "rescore": maintenance.retrain_and_rescore,
    "release": release.release_if_better,
    "stream-train": training_streams.start_training,
    "stream-test-then-train": training_streams.start_test_then_train,
    "stream-classify": classifying_streams.start_classifying,
    "stream-classify-live": classifying_streams.start_live_classifying,
    "stream-tally": classifying_streams.start_daily_tally,
    "stream-verify": verifying_streams.start_verifying,
    "query": run_query,
}

# Extra add_argument() keyword arguments, keyed by the job parameter's type annotation.
ARGPARSE_KWARGS_BY_TYPE = {
    Paths: {"nargs": "+", "metavar": "PATH"},
    Sequence[str]: {"nargs": "+"},
    LineStreamSource: {"type": LineStreamSource, "metavar": "FOLDER"},
    bool: {"action": argparse.BooleanOptionalAction},
    float: {"type": float},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="countwise")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _session, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
        if _is_streaming_job(job):
            subparser.add_argument(
                "--file-format", choices=["parquet", "text"], default="parquet"
            )
            subparser.add_argument("--files-per-batch", type=int, metavar="N")
        else:
            subparser.add_argument(
                "--show", type=int, metavar="N", help="print N rows of the result"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and block until it finishes."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("command")]
    if _is_streaming_job(job):
        _run_stream(job, **options)
    else:
        _run_batch(job, **options)


def _run_batch(
    job: Callable[..., DataFrame], show: int | None, **options: object
) -> None:
    result = job(build_session(), **options)
    if show:
        result.show(show, truncate=60)


def _run_stream(
    job: Callable[..., StreamingQuery],
    file_format: str,
    files_per_batch: int | None,
    **options: object,
) -> None:
    for name, value in options.items():
        if isinstance(value, LineStreamSource):
            options[name] = LineStreamSource(value.path, file_format, files_per_batch)
    job(build_session(), **options).awaitTermination()


def _is_streaming_job(job: Callable) -> bool:
    return inspect.signature(job).return_annotation is StreamingQuery


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    kwargs = ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
    if parameter.default is parameter.empty:
        parser.add_argument(flag, required=True, **kwargs)
    else:
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)r", **kwargs
        )
