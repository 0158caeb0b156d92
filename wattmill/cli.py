"""Command-line interface: ``python -m wattmill <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wattmill.errors import InputError, WattmillError
from wattmill.ml.boosting import EARLY_STOPPING_ROUNDS, BoostingSettings
from wattmill.ml.store import ModelStore
from wattmill.ml.tuning import Grid
from wattmill.plans.backlog import BackfillStore
from wattmill.plans.baselines import build_hourly_profile
from wattmill.plans.incremental import upsert_readings, open_prepared_readings_table
from wattmill.plans.ingestion import load_buildings, load_readings, load_weather
from wattmill.plans.preparation import Dimensions
from wattmill.plans.request_files import score_files
from wattmill.plans.scoring import score
from wattmill.plans.training import train
from wattmill.plans.training_set import Balancing, TrainingOptions
from wattmill.queries import (
    consumption,
    imputation,
    ingestion,
    models,
    preparation,
    quality,
    sampling,
    streams,
)
from wattmill.schema import READINGS_SCHEMA, WEATHER_SCHEMA
from wattmill.session import build_session
from wattmill.sources.run import Run
from wattmill.sources.stored_table import StoredTable
from wattmill.sources.tables import DataFolder, Inputs, read_buildings, read_input
from wattmill.streaming import files, readings, scoring, weather

log = logging.getLogger(__name__)

LOADERS = {
    "readings": load_readings,
    "weather": load_weather,
    "buildings": load_buildings,
}
STREAM_JOBS = {
    "enrich": readings.enrich_arrivals,
    "count-meters": readings.count_meters,
    "keep-latest": readings.keep_latest,
    "monitor-feed": readings.monitor_feed,
    "track-error": readings.track_error,
    "fill-weather": weather.fill_daily,
    "match-weather": weather.match_requests,
    "load-files": files.load_landing_files,
    "score": scoring.score_arrivals,
    "retrain": scoring.retrain_on_arrivals,
}
_QUERY_MODULES = (
    preparation,
    imputation,
    sampling,
    quality,
    consumption,
    ingestion,
    models,
    streams,
)
_COMPACTION_INTERVAL_SECONDS = 24 * 60 * 60
_INPUT_HELP = "a Parquet or CSV file, folder or pattern, or table:<catalog name>"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattmill").setLevel(logging.INFO)
    try:
        options.command(build_session(settings=dict(options.conf)), options)
    except WattmillError as error:
        log.error("%s", error)
        return 1
    return 0


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tune, evaluate and save an energy model."""
    train(
        spark,
        options.readings,
        options.buildings,
        options.weather,
        options.model,
        options.output,
        _build_boosting_params(Grid, options),
        _build_training_options(options),
        options.patience,
        options.search_on_folds,
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score requested meter-hours with a saved model and write the predictions as CSV."""
    score(
        spark,
        options.model,
        options.requests,
        options.buildings,
        options.weather,
        options.output,
    )


def _score_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score each request CSV into its own file, preserving columns and row order and appending the prediction."""
    buildings_df = read_buildings(spark, options.buildings)
    weather_df = read_input(spark, options.weather, WEATHER_SCHEMA)
    store = ModelStore(spark, options.model)
    run = Run(spark, "score_files", options.output)
    score_files(store, options.files, Dimensions.prepare(buildings_df, weather_df), run)


def _score_backlog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill predictions into a table partitioned by month, resuming where an earlier run stopped."""
    inputs = Inputs.read(
        spark, options.requests, options.buildings, options.weather, labelled=False
    )
    store = ModelStore(spark, options.model)
    pending_months = BackfillStore(spark, options.output).score(
        inputs, store, options.max_months
    )
    log.info("%d months are left to score.", len(pending_months))


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a directory of CSV files into a typed table, quarantining invalid records."""
    LOADERS[options.kind](
        options.files, Run(spark, f"load_{options.kind}", options.output)
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a batch of readings into the prepared readings table."""
    table = open_prepared_readings_table(spark, options.output)
    upsert_readings(
        table, read_input(spark, options.readings, READINGS_SCHEMA, lasting_ids=True)
    )
    if options.compact:
        _compact_table(table)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job until all available data is processed, or indefinitely with --interval."""
    job = STREAM_JOBS[options.job](
        **_build_stream_arguments(spark, options), folder=options.output
    )
    query = job.start(options.interval)
    while True:
        terminated = query.awaitTermination(_COMPACTION_INTERVAL_SECONDS)
        if options.compact:
            _compact_table(job.table)
        if terminated:
            return


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a directory of tables, and show or write its result."""
    result = get_named_queries()[options.name](spark, options.data)
    if options.output:
        Run(spark, options.name, options.output).write_table(options.name, result)
    else:
        result.show(truncate=False)


def _build_stream_arguments(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, Any]:
    """Build the selected streaming job's keyword arguments from the data directory and CLI options."""
    data = DataFolder(spark, options.data)
    if options.job in ("score", "retrain") and not options.model:
        raise InputError(f"The {options.job} job needs --model.")
    match options.job:
        case "enrich":
            dimensions = Dimensions.prepare(data["buildings"], data["training_weather"])
            return {"readings": data.stream("meter_readings"), "dimensions": dimensions}
        case "monitor-feed":
            return {
                "readings": data.stream("meter_readings"),
                "buildings": data["buildings"],
            }
        case "track-error":
            profile = build_hourly_profile(data["meter_readings"])
            return {"readings": data.stream("meter_readings"), "profile": profile}
        case "fill-weather":
            return {"weather": data.stream("scoring_weather")}
        case "match-weather":
            return {
                "requests": data.stream("scoring_requests"),
                "weather": data.stream("scoring_weather"),
                "buildings": data["buildings"],
            }
        case "load-files":
            return {"spark": spark, "landing": options.data}
        case "score":
            return {
                "requests": data.stream("scoring_requests"),
                "dimensions": Dimensions.prepare(
                    data["buildings"], data["scoring_weather"]
                ),
                "store": ModelStore(spark, options.model),
            }
        case "retrain":
            return {
                "inputs": Inputs(
                    data.stream("meter_readings"),
                    data["buildings"],
                    data["training_weather"],
                ),
                "store": ModelStore(spark, options.model),
                "settings": _build_boosting_params(BoostingSettings, options),
                "options": _build_training_options(options),
            }
        case _:
            return {"readings": data.stream("meter_readings")}


def _build_boosting_params[T](params_cls: type[T], options: argparse.Namespace) -> T:
    return params_cls(
        options.rounds, options.depth, options.learning_rate, options.leaf_penalty
    )


def _build_training_options(options: argparse.Namespace) -> TrainingOptions:
    return TrainingOptions(
        options.log_label, options.fix_units, Balancing(options.balancing)
    )


def _compact_table(table: StoredTable) -> None:
    for superseded_dir in table.compact():
        log.info("Superseded, and free to expire: %s", superseded_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wattmill", description="Building energy jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *input_args: str, **dir_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option, help_text in (
            dict.fromkeys(input_args, _INPUT_HELP) | dir_args
        ).items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        subparser.add_argument(
            "--conf",
            nargs=2,
            action="append",
            default=[],
            metavar=("KEY", "VALUE"),
            help="a Spark setting",
        )
        return subparser

    model_arg = {"model": "the folder of the saved model"}
    output_arg = {"output": "the folder to write to"}
    scoring_inputs = ("requests", "buildings", "weather")
    compact_kwargs = {
        "action": "store_true",
        "help": "fold the table's batches into one, daily and at the end",
    }

    train_parser = add_command(
        "train", _train, "readings", "buildings", "weather", **model_arg, **output_arg
    )
    _add_training_arguments(train_parser, Grid)
    train_parser.add_argument(
        "--patience",
        type=int,
        default=EARLY_STOPPING_ROUNDS,
        help="default: %(default)s",
    )
    train_parser.add_argument(
        "--search-on-folds", action="store_true", help="cross-validate every candidate"
    )

    add_command("score", _score, *scoring_inputs, **model_arg, **output_arg)
    add_command(
        "score-files",
        _score_files,
        "buildings",
        "weather",
        files="the folder of CSV files",
        **model_arg,
        **output_arg,
    )

    backfill_parser = add_command(
        "score-backlog", _score_backlog, *scoring_inputs, **model_arg, **output_arg
    )
    backfill_parser.add_argument(
        "--max-months", type=int, help="stop after so many months"
    )

    load_parser = add_command(
        "load", _load, files="the folder of CSV files", **output_arg
    )
    _add_function_argument(load_parser, "kind", LOADERS)

    merge_parser = add_command(
        "merge", _merge, "readings", output="the folder of the stored table"
    )
    merge_parser.add_argument("--compact", **compact_kwargs)

    stream_parser = add_command(
        "stream",
        _stream,
        data="the folder of tables, or of CSV files to load",
        **output_arg,
    )
    _add_function_argument(stream_parser, "job", STREAM_JOBS)
    stream_parser.add_argument(
        "--model", help="the folder of the saved model, for score and retrain"
    )
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch every e.g. '10 minutes'"
    )
    stream_parser.add_argument("--compact", **compact_kwargs)
    _add_training_arguments(stream_parser, BoostingSettings)

    query_parser = add_command(
        "query", _query, data="the folder that holds each table as <name>.parquet"
    )
    _add_function_argument(query_parser, "name", get_named_queries())
    query_parser.add_argument("--output", help="write the result below this folder")
    return parser


def _add_function_argument(
    parser: argparse.ArgumentParser, name: str, functions: Mapping[str, Callable]
) -> None:
    """Add a positional argument that selects a function, and list the docstring summaries in the help."""
    parser.add_argument(
        name, choices=functions, metavar=name, help="one of those below"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{choice}\n    {function.__doc__.splitlines()[0]}"
        for choice, function in functions.items()
    )


def _add_training_arguments(parser: argparse.ArgumentParser, params_cls: type) -> None:
    """Add label, class balancing and hyperparameter options; ``Grid`` takes multiple values per field."""
    group = parser.add_argument_group("training")
    group.add_argument("--log-label", action="store_true", help="learn ln(1 + reading)")
    group.add_argument(
        "--fix-units", action="store_true", help="learn all readings in kWh"
    )
    group.add_argument(
        "--balancing", choices=list(map(str, Balancing)), default="undersample"
    )
    for param_field, scalar_field in zip(fields(params_cls), fields(BoostingSettings)):
        group.add_argument(
            f"--{param_field.name.replace('_', '-')}",
            type=scalar_field.type,
            nargs="+" if params_cls is Grid else None,
            default=param_field.default,
            help="default: %(default)s",
        )
