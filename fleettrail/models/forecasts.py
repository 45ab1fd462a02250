"""Forecasting models for speed and remaining trip time, backtested on a time-based train/test split."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    weekday,
    when,
)

from fleettrail.functions.clock import seconds_between
from fleettrail.functions.geo import grid_cell_id
from fleettrail.functions.motion import MAX_PLAUSIBLE_SPEED, is_moving
from fleettrail.models.effects import EffectsModel
from fleettrail.operators.ordered_groups import Running, Span
from fleettrail.operators.points import Tracks
from fleettrail.runtime.scratch import materialize

log = logging.getLogger(__name__)

# Inclusive hour ranges for the weekday morning and evening rush hours.
_RUSH_HOURS = ((7, 9), (15, 18))


@dataclass(frozen=True)
class Backtest:
    """Predictions for the test period, their error, and the error of a constant baseline."""

    predictions: DataFrame
    error: float | None
    baseline_error: float | None


class SpeedModel:
    """Predicts the speed of moving buses using only location and time of week."""

    def __init__(self, spark: SparkSession, path: str):
        levels = [
            ["weekend", "hour"],
            ["block"],
            ["area", "rush"],
            ["block", "rush"],
            ["spot"],
        ]
        self.effects = EffectsModel(spark, str(path), levels, prior_rows=20)

    def fit(self, points: DataFrame) -> None:
        """Fit the model on moving points and save it."""
        self.effects.fit(
            self._with_features(points.filter(is_moving(col("speed")))), "speed"
        )

    def predict(self, points: DataFrame) -> DataFrame:
        """Add ``predicted_speed`` to rows with ``latitude``, ``longitude`` and ``tstamp``."""
        clamped_speed = least(
            greatest("prediction", lit(0.0)), lit(MAX_PLAUSIBLE_SPEED)
        )
        scored = self.effects.predict(self._with_features(points))
        return scored.select(*points.columns, clamped_speed.alias("predicted_speed"))

    @staticmethod
    def _with_features(points: DataFrame) -> DataFrame:
        spatial_features = {
            "area": grid_cell_id(100),
            "block": grid_cell_id(500),
            "spot": grid_cell_id(2500),
        }
        return points.withColumns({**spatial_features, **_time_features()})


class RemainingTimeModel:
    """Predicts a trip's remaining time from its origin, current location and elapsed time.

    The target is square-root transformed so a few very long trips don't pull predictions off the median.
    """

    def __init__(self, spark: SparkSession, path: str):
        levels = [
            ["came_from", "block"],
            ["origin", "block"],
            ["age"],
            ["origin", "spot"],
            ["rush"],
        ]
        self.effects = EffectsModel(spark, str(path), levels, prior_rows=5)

    @staticmethod
    def progress(tracks: Tracks) -> DataFrame:
        """Add trip progress features, using only the current and earlier points to avoid leakage."""
        timestamp, block = col("tstamp"), col("block")
        gridded_points = tracks.points.withColumns(
            {"block": grid_cell_id(500), "spot": grid_cell_id(2000)}
        )
        block_transition = when(
            block != col("previous_block"), struct(timestamp, "previous_block")
        )
        points_with_history = tracks.trips.with_running(
            tracks.trips.with_previous(gridded_points, "block"),
            start=Running.min(struct(timestamp, block)),
            turn=Running.max(block_transition),
        )
        elapsed_bucket = floor(
            2 * log1p(seconds_between(col("start.tstamp"), timestamp) / 30)
        )
        return points_with_history.withColumns(
            {
                "started": col("start.tstamp"),
                "origin": col("start.block"),
                "came_from": coalesce("turn.previous_block", block),
                "age": elapsed_bucket,
                "rush": _time_features()["rush"],
            }
        ).drop("start", "turn", "previous_block")

    def fit(self, features: DataFrame) -> None:
        """Fit the model on :meth:`progress` output labeled with ``remaining_s`` and save it."""
        self.effects.fit(features.withColumn("root", sqrt("remaining_s")), "root")

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``predicted_s`` to the output of :meth:`progress`."""
        predicted_s = F.pow(greatest("prediction", lit(0.0)), 2).alias("predicted_s")
        return self.effects.predict(features).select(*features.columns, predicted_s)


def backtest_speed(points: DataFrame, model: SpeedModel, split_date: date) -> Backtest:
    """Train on moving points before ``split_date`` and evaluate RMSE on the remaining moving points."""
    moving_points = materialize(points.filter(is_moving(col("speed"))))
    is_test = col("tstamp").cast("date") >= split_date
    model.fit(moving_points.filter(~is_test))
    scored = model.predict(moving_points.filter(is_test))
    predictions = materialize(
        scored.select("trip_id", "tstamp", "speed", "predicted_speed")
    )
    prediction_cols = (col("predicted_speed"), lit(model.effects.mean()))
    errors = predictions.agg(
        *[sqrt(avg(F.pow(pred - col("speed"), 2))) for pred in prediction_cols]
    )
    return _build_backtest("speed forecast RMSE", predictions, errors)


def backtest_remaining_time(
    tracks: Tracks, model: RemainingTimeModel, split_date: date
) -> Backtest:
    """Train on trips that start before ``split_date`` and evaluate MAE on the remaining trips.

    A trip ends at its last moving point, so dwell time at the terminal is excluded.
    """
    timestamp = col("tstamp")
    remaining_s = col("remaining_s")
    end_time = Running.max(when(is_moving(col("speed")), timestamp), Span.WHOLE)
    examples = materialize(
        tracks.trips.with_running(model.progress(tracks), finish=end_time)
        .withColumn("remaining_s", seconds_between(timestamp, col("finish")))
        .filter(remaining_s >= 0)
        .drop("latitude", "longitude", "speed", "copies", "finish")
    )
    is_test = col("started").cast("date") >= split_date
    model.fit(examples.filter(~is_test))
    scored = model.predict(examples.filter(is_test))
    predictions = materialize(
        scored.select("trip_id", timestamp, remaining_s, "predicted_s")
    )
    train_median = (
        examples.filter(~is_test).agg(percentile_approx(remaining_s, 0.5)).first()[0]
    )
    prediction_cols = (col("predicted_s"), lit(train_median))
    errors = predictions.agg(
        *[avg(F.abs(pred - remaining_s)) for pred in prediction_cols]
    )
    return _build_backtest("remaining time MAE", predictions, errors)


def _build_backtest(
    metric_name: str, predictions: DataFrame, errors: DataFrame
) -> Backtest:
    result = Backtest(predictions, *errors.first())
    log.info(
        "%s: %s, against %s for a constant",
        metric_name,
        result.error,
        result.baseline_error,
    )
    return result


def _time_features() -> dict[str, Column]:
    hour = F.hour("tstamp")
    is_weekend = weekday(col("tstamp").cast("date")) >= 5
    morning, evening = _RUSH_HOURS
    rush_period = (
        when(is_weekend, 0)
        .when(hour.between(*morning), 1)
        .when(hour.between(*evening), 2)
    )
    return {"hour": hour, "weekend": is_weekend, "rush": rush_period.otherwise(0)}
