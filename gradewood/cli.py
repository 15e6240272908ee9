"""Validate, profile and grade laboratory samples. Paths may be local, HDFS or object storage."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from gradewood.errors import GradewoodError
from gradewood.forest import ForestParams
from gradewood.functions.draws import DEFAULT_SEED
from gradewood.jobs import evaluate, ingest, release, score, train, tune, uploads
from gradewood.operators.sampling import DEFAULT_FRACTION, PREVIEW_ROWS
from gradewood.plans import (
    evaluation,
    ingestion,
    predictions,
    profiles,
    samples,
    streams,
    submissions,
    training,
)
from gradewood.schema import WINE, SampleSchema
from gradewood.sources.catalog import SAMPLE_KEY
from gradewood.sources.mllib import save_mllib_forest
from gradewood.sources.model_store import load_forest
from gradewood.sources.tables import Tables, write_tables
from gradewood.streaming.base import StreamJob, run_streams
from gradewood.streaming.landing import LandingFolder
from gradewood.streaming.measurements import LatestPredictions, RunningProfileJob
from gradewood.streaming.retraining import create_live_jobs
from gradewood.streaming.uploads import DailyAccuracy, RunningUploadF1, UploadScoring

_PLAN_MODULES = (
    evaluation,
    ingestion,
    predictions,
    profiles,
    samples,
    streams,
    submissions,
    training,
)
_SCORING_STREAMS = {
    "files": LandingFolder,
    "uploads": UploadScoring,
    "upload-f1": RunningUploadF1,
    "daily-accuracy": DailyAccuracy,
    "measurements": LatestPredictions,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print a preview of each output table, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gradewood").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"gradewood {args.command}").getOrCreate()
    try:
        for name, table in args.run(spark, args).items():
            print(name)
            table.show(PREVIEW_ROWS, truncate=40)
    except GradewoodError as error:
        print(f"gradewood: {error}", file=sys.stderr)
        return 1
    return 0


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of `gradewood.plans`, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _scan(spark: SparkSession, args: Namespace) -> Tables:
    """Ingest a directory of .csv files into one typed table."""
    return ingest.ingest_folder(
        spark, args.input, args.output, schema=_build_schema(args), strict=args.strict
    )


def _train(spark: SparkSession, args: Namespace) -> Tables:
    """Train a random forest on labelled files and publish it."""
    return train.train_and_publish(
        spark,
        args.input,
        args.model,
        args.output,
        seed=args.seed,
        params=ForestParams(args.trees, args.depth, args.impurity),
        oversample=args.oversample,
        partitions=args.partitions,
        schema=_build_schema(args),
        strict=args.strict,
    )


def _validate(spark: SparkSession, args: Namespace) -> Tables:
    """Report a model's accuracy and micro-F1 across all labelled files."""
    return evaluate.validate_model(
        spark, args.input, args.model, args.output, strict=args.strict
    )


def _validate_saved(spark: SparkSession, args: Namespace) -> Tables:
    """Report the accuracy of several saved MLlib forests, numbered from 1."""
    model_paths = dict(enumerate(args.models, 1))
    return evaluate.validate_model_folders(
        spark,
        args.input,
        model_paths,
        args.output,
        schema=_build_schema(args),
        strict=args.strict,
    )


def _importance(spark: SparkSession, args: Namespace) -> Tables:
    """Compute a model's feature importance on a labelled Parquet table."""
    df = spark.read.parquet(args.input)
    return {
        "features": evaluate.compute_feature_importance(
            df, args.key, args.model, seed=args.seed
        )
    }


def _test(spark: SparkSession, args: Namespace) -> Tables:
    """Report a model's accuracy and micro-F1 on each labelled file."""
    return evaluate.evaluate_files(spark, args.input, args.model, args.output)


def _release(spark: SparkSession, args: Namespace) -> Tables:
    """Train, publish, validate and test in one run."""
    return release.release_model(
        spark,
        args.training,
        args.validation,
        args.test,
        args.model,
        args.output,
        seed=args.seed,
        params=ForestParams(args.trees, args.depth, args.impurity),
        schema=_build_schema(args),
        resume=args.resume,
    )


def _tune(spark: SparkSession, args: Namespace) -> Tables:
    """Run a grid search on Parquet training and validation tables and publish the best model."""
    grid = [
        ForestParams(*values)
        for values in product(args.trees, args.depth, args.impurity)
    ]
    tables = spark.read.parquet(args.training), spark.read.parquet(args.validation)
    trials = tune.search_grid(
        *tables,
        args.key,
        args.model,
        candidates=grid,
        seed=args.seed,
        schema=_build_schema(args),
    )
    return {"candidates": trials}


def _score(spark: SparkSession, args: Namespace) -> Tables:
    """Score .csv files and write their lines with the predicted grades."""
    return score.score_files(
        spark,
        args.input,
        args.model,
        args.output,
        labelled=not args.unlabelled,
        strict=args.strict,
    )


def _rescore(spark: SparkSession, args: Namespace) -> Tables:
    """Rescore a table of stored predictions with the given model."""
    stored = score.StoredPredictions(spark, args.table)
    return {"changed": stored.rescore(load_forest(spark, args.model))}


def _export_model(spark: SparkSession, args: Namespace) -> Tables:
    """Export a model in MLlib format. The output path must not already exist."""
    save_mllib_forest(spark, load_forest(spark, args.model), args.output)
    return {}


def _answer(spark: SparkSession, args: Namespace) -> Tables:
    """Validate and score all uploads in a data directory."""
    return uploads.validate_and_score_uploads(
        spark, args.input, args.model, args.output
    )


def _stream(spark: SparkSession, args: Namespace) -> Tables:
    """Stream from a landing directory (files) or a data directory's tables (all other jobs)."""
    run_streams(_build_stream_jobs(spark, args), args.interval)
    return {}


def _build_stream_jobs(spark: SparkSession, args: Namespace) -> Sequence[StreamJob]:
    if args.job == "profile":
        return [RunningProfileJob(spark, args.input, args.output)]
    if args.model is None:
        raise GradewoodError(f"the {args.job} stream needs --model")
    if args.job == "retrain":
        return create_live_jobs(spark, args.input, args.model, args.output)
    return [_SCORING_STREAMS[args.job](spark, args.input, args.model, args.output)]


def _query(spark: SparkSession, args: Namespace) -> Tables:
    """Run a predefined query on a data directory."""
    query = get_named_queries()[args.name]
    if args.output is None:
        return {"result": query(spark, args.input)}
    query_kwargs = (
        {"output": args.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    return write_tables(
        spark, args.output, result=query(spark, args.input, **query_kwargs)
    )


def _build_schema(args: Namespace) -> SampleSchema:
    return SampleSchema(args.features, args.label, args.delimiter)


def _build_parser() -> ArgumentParser:
    schema_parser = ArgumentParser(add_help=False)
    schema_parser.add_argument(
        "--features", nargs="+", default=WINE.features, help="in file order"
    )
    schema_parser.add_argument(
        "--label", default=WINE.label, help="the column after the features"
    )
    schema_parser.add_argument("--delimiter", default=WINE.delimiter)
    strict_parser = ArgumentParser(add_help=False)
    strict_parser.add_argument(
        "--strict", action="store_true", help="fail on any rejected line"
    )
    seed_parser = ArgumentParser(add_help=False)
    seed_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    forest_parser = ArgumentParser(add_help=False, parents=[schema_parser, seed_parser])
    forest_parser.add_argument("--trees", type=int, default=ForestParams.num_trees)
    forest_parser.add_argument("--depth", type=int, default=ForestParams.max_depth)
    forest_parser.add_argument(
        "--impurity", choices=("gini", "entropy"), default=ForestParams.impurity
    )

    parser = ArgumentParser(prog="gradewood", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, path_args: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args.split():
            subparser.add_argument(f"--{path_arg}", required=True, metavar="LOCATION")
        return subparser

    add_command("scan", _scan, "input output", schema_parser, strict_parser)
    add_command("validate", _validate, "input model output", strict_parser)
    add_command("test", _test, "input model output")
    add_command("answer", _answer, "input model output")
    add_command("rescore", _rescore, "table model")
    add_command("export-model", _export_model, "model output")

    command = add_command(
        "validate-saved", _validate_saved, "input output", schema_parser, strict_parser
    )
    command.add_argument("--models", nargs="+", required=True, metavar="LOCATION")

    command = add_command("importance", _importance, "input model", seed_parser)
    command.add_argument("--key", nargs="+", default=SAMPLE_KEY, help="unique per row")

    command = add_command(
        "train", _train, "input model output", forest_parser, strict_parser
    )
    command.add_argument("--oversample", type=float, default=DEFAULT_FRACTION)
    command.add_argument(
        "--partitions", type=int, help="tasks to fit on; by default from the rows"
    )

    command = add_command(
        "release", _release, "training validation test model output", forest_parser
    )
    command.add_argument("--resume", action="store_true", help="go on after a stop")

    command = add_command(
        "tune", _tune, "training validation model", schema_parser, seed_parser
    )
    command.add_argument(
        "--key", nargs="+", default=SAMPLE_KEY, help="unique per training row"
    )
    command.add_argument("--trees", type=int, nargs="+", default=tune.GRID_TREES)
    command.add_argument("--depth", type=int, nargs="+", default=tune.GRID_DEPTHS)
    command.add_argument("--impurity", nargs="+", default=tune.GRID_IMPURITIES)

    command = add_command("score", _score, "input model output", strict_parser)
    command.add_argument(
        "--unlabelled", action="store_true", help="the files hold only features"
    )

    command = add_command("stream", _stream, "input output")
    command.add_argument("job", choices=(*_SCORING_STREAMS, "profile", "retrain"))
    command.add_argument("--model", metavar="LOCATION")
    command.add_argument(
        "--interval", help="such as '30 seconds'; by default stop once caught up"
    )

    command = add_command("query", _query, "input")
    query_names = sorted(get_named_queries())
    command.add_argument(
        "name", choices=query_names, metavar="NAME", help="%(choices)s"
    )
    command.add_argument(
        "--output", metavar="LOCATION", help="store the result and its tables"
    )
    return parser
