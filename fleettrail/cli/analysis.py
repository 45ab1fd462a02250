"""Subcommands that output a table from a predefined query, a fitted model or another job's target."""

import inspect
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleettrail.analytics.traffic import estimate_distinct_trips
from fleettrail.cli import options as o
from fleettrail.cli.options import Command, Option, required
from fleettrail.models import congestion, faulty_units, forecasts, streets
from fleettrail.operators.points import Tracks, compact
from fleettrail.plans import incremental, maintenance, merge
from fleettrail.queries.catalog import QUERIES
from fleettrail.streaming import activity, live_views

# Tables that store versions or summaries, keyed by the subcommand that maintains them.
_TABLES_BY_JOB = {
    "merge-facts": merge.keyed_fact_table,
    "merge-trips": merge.trip_table,
    "refresh": incremental.valid_reading_table,
    "clean-stream": incremental.valid_reading_table,
    "monitor-rules": live_views.rule_monitor_table,
    "track-positions": live_views.latest_position_table,
    "track-sessions": activity.SessionTable,
    "count-activity": activity.area_activity_table,
}


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a data folder."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def read_table(spark: SparkSession, args: Namespace) -> None:
    """Read the current rows of a table maintained by another job."""
    _write_or_show(_TABLES_BY_JOB[args.job](spark, args.target).read(), args)


def forecast_speed(spark: SparkSession, args: Namespace) -> dict:
    """Fit and save a model of speed by location and time, and evaluate it on held-out days."""
    model = forecasts.SpeedModel(spark, args.model)
    backtest = forecasts.backtest_speed(
        compact(o.history(spark, args)), model, args.test_from
    )
    _write_or_show(backtest.predictions, args)
    return {"rmse": backtest.error, "baseline_rmse": backtest.baseline_error}


def forecast_remaining(spark: SparkSession, args: Namespace) -> dict:
    """Fit and save a model of remaining trip time, and evaluate it on held-out trips."""
    model = forecasts.RemainingTimeModel(spark, args.model)
    backtest = forecasts.backtest_remaining_time(
        Tracks.of(o.history(spark, args)), model, args.test_from
    )
    _write_or_show(backtest.predictions, args)
    return {"mae": backtest.error, "baseline_mae": backtest.baseline_error}


def cluster_congestion(spark: SparkSession, args: Namespace) -> None:
    """Cluster locations by their daily speed profiles and save the centroids."""
    profiles = congestion.speed_profiles(compact(o.history(spark, args)))
    _write_or_show(congestion.cluster_profiles(profiles, args.model), args)


def rank_units(spark: SparkSession, args: Namespace) -> None:
    """Fit and save a fleet baseline, and rank vehicles by anomaly score."""
    _write_or_show(
        faulty_units.detect_faulty_units(o.readings(spark, args), args.model), args
    )


def map_streets(spark: SparkSession, args: Namespace) -> None:
    """Infer and save the street segments, and snap each reading onto them."""
    _write_or_show(
        streets.infer_streets_and_snap(o.history(spark, args), args.model), args
    )


def sketch_trips(spark: SparkSession, args: Namespace) -> None:
    """Save HyperLogLog sketches per grid cell and day, and estimate distinct trips from them."""
    maintenance.store_trip_sketches(o.history(spark, args), args.model)
    _write_or_show(
        estimate_distinct_trips(maintenance.read_trip_sketches(spark, args.model)), args
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _format_query_list() -> str:
    summaries = {
        name: inspect.getdoc(function).splitlines()[0]
        for name, function in QUERIES.items()
    }
    return "\n".join(
        ["queries:", *(f"  {name:28}{summaries[name]}" for name in sorted(summaries))]
    )


_OUTPUT_OPTION = Option(
    "--output", "new folder for the whole result, which is previewed otherwise"
)
_FIT_OPTIONS = (
    required("--model", "new folder in which to save what is learned"),
    _OUTPUT_OPTION,
)
_TEST_FROM_OPTION = required(
    "--test-from", "first day held out from training", type=date.fromisoformat
)
_QUERY_OPTIONS = (
    Option("name", "one of the queries below", choices=QUERIES, metavar="NAME"),
    required("--data", "folder that holds the tables as <name>.parquet"),
)
_READ_TABLE_OPTIONS = (
    Option("job", "the job that maintains the table", choices=_TABLES_BY_JOB),
    required("--target", "that job's target folder"),
)

COMMANDS = (
    Command(query, (*_QUERY_OPTIONS, _OUTPUT_OPTION), epilog=_format_query_list()),
    Command(read_table, (*_READ_TABLE_OPTIONS, _OUTPUT_OPTION)),
    Command(forecast_speed, (o.HISTORY, _TEST_FROM_OPTION, *_FIT_OPTIONS)),
    Command(forecast_remaining, (o.HISTORY, _TEST_FROM_OPTION, *_FIT_OPTIONS)),
    Command(cluster_congestion, (o.HISTORY, *_FIT_OPTIONS)),
    Command(rank_units, (o.READINGS, *_FIT_OPTIONS)),
    Command(map_streets, (o.HISTORY, *_FIT_OPTIONS)),
    Command(sketch_trips, (o.HISTORY, *_FIT_OPTIONS)),
)
