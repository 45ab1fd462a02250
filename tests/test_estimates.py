"""Test sketches against exact results, and models against held-out data and synthetic ground truth."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from fleettrail.analytics import traffic
from fleettrail.models import congestion, faulty_units, forecasts, streets
from fleettrail.operators.points import Tracks, compact
from fleettrail.queries import inputs, learning, network
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    frame,
    history,
    point,
    make_reading,
    records,
    collect_tuples,
    typed,
)

SECONDS_PER_DAY = 86_400
SECOND_DAY = date(2025, 5, 2)
PROFILES_SCHEMA = (
    "cell_lat int, cell_lon int, morning double, midday double, evening double"
)


def area(row):
    return math.floor(row["latitude"] * 100), math.floor(row["longitude"] * 100)


def test_quantile_rank_error_is_within_one_percent(spark):
    rng = random.Random(1)
    rows = [
        point(1, rng.randrange(3700), speed=40 * rng.random() ** 3)
        for _ in range(30_000)
    ]
    speeds_by_hour = defaultdict(list)
    for row in rows:
        speeds_by_hour[row["tstamp"].hour].append(row["speed"])
    invalid_rows = [
        point(1, None),
        *[point(1, 0, speed=speed) for speed in (None, -1.0, 41.0, math.nan)],
    ]
    actual = records(
        traffic.compute_speed_quantiles(
            history(spark, rows + invalid_rows).repartition(6)
        )
    )
    assert len(actual) == len(speeds_by_hour)
    for row in actual:
        speeds = sorted(speeds_by_hour[row["hour_of_day"]])
        assert row["readings"] == len(speeds)
        for name, quantile in [("p50", 0.5), ("p85", 0.85), ("p95", 0.95)]:
            min_rank = bisect_left(speeds, row[name]) + 1
            max_rank = bisect_right(speeds, row[name])
            assert min_rank <= max_rank
            assert abs(max_rank - quantile * len(speeds)) <= 0.01 * len(speeds) + 1


def test_sketches_count_distinct_trips_across_days(spark):
    rows = [point(trip, 0) for trip in range(30_000)] + [point(-1, None)]
    rows += [point(trip, SECONDS_PER_DAY) for trip in range(20_000, 40_000)]
    estimates_df = traffic.estimate_distinct_trips(
        traffic.build_daily_trip_sketches(history(spark, rows))
    )
    actual = collect_tuples(estimates_df, "event_day", "readings", "trips")
    assert [readings for _, readings, _ in actual] == [30_000, 20_000, 50_000]
    assert [trips for *_, trips in actual] == pytest.approx(
        [30_000, 20_000, 40_000], rel=0.03
    )


def test_stored_sketches_approximate_fact_table_counts(spark, data_dir):
    trips_by_key = defaultdict(list)
    for row in records(inputs.history(spark, data_dir).where("tstamp IS NOT NULL")):
        for day in (row["tstamp"].date(), None):
            trips_by_key[*area(row), day].append(row["trip_id"])
    actual = collect_tuples(network.approx_distinct_trips(spark, data_dir))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(trips) for key, trips in trips_by_key.items()
    }
    assert all(
        row[4] == pytest.approx(len(set(trips_by_key[row[:3]])), rel=0.05, abs=1)
        for row in actual
    )


@pytest.mark.parametrize(("scale", "factor"), [("sf0.01", 1.0), ("sf0.1", 0.95)])
def test_speed_forecast_beats_mean_baseline(spark, data_root, tmp_path, scale, factor):
    points_df = inputs.points(spark, data_root / scale)
    model = forecasts.SpeedModel(spark, tmp_path)
    result = forecasts.backtest_speed(points_df, model, learning.TEST_FROM)
    assert result.error < factor * result.baseline_error
    actual, predicted = np.array(
        collect_tuples(result.predictions, "speed", "predicted_speed")
    ).T
    assert result.error == pytest.approx(np.sqrt(np.mean((actual - predicted) ** 2)))


@pytest.mark.parametrize(("scale", "factor"), [("sf0.01", 1.0), ("sf0.1", 0.9)])
def test_remaining_time_forecast_beats_median_baseline(
    spark, data_root, tmp_path, scale, factor
):
    tracks = inputs.tracks(spark, data_root / scale)
    model = forecasts.RemainingTimeModel(spark, tmp_path)
    result = forecasts.backtest_remaining_time(tracks, model, learning.TEST_FROM)
    assert result.error < factor * result.baseline_error
    actual, predicted = np.array(
        collect_tuples(result.predictions, "remaining_s", "predicted_s")
    ).T
    assert result.error == pytest.approx(np.mean(np.abs(actual - predicted)))
    assert predicted.min() >= 0


def test_speed_forecast_has_no_target_leakage(spark, tmp_path):
    train_rows = [
        point(t, 5 * i, x=50 * i, speed=3.0 + i) for t in range(30) for i in range(10)
    ]

    def forecast(test_speed):
        test_rows = [
            point(99, SECONDS_PER_DAY + i, x, speed=test_speed)
            for i, x in enumerate([0, 450, 20_000])
        ]
        model_path = tmp_path / str(test_speed)
        points_df = compact(history(spark, train_rows + test_rows))
        result = forecasts.backtest_speed(
            points_df, forecasts.SpeedModel(spark, model_path), SECOND_DAY
        )
        reloaded_df = forecasts.SpeedModel(spark, model_path).predict(
            history(spark, test_rows).drop("speed")
        )
        predictions = collect_tuples(result.predictions, "tstamp", "predicted_speed")
        assert predictions == collect_tuples(reloaded_df, "tstamp", "predicted_speed")
        return [speed for _, speed in predictions]

    slow_area_speed, fast_area_speed, unseen_area_speed = forecast(1.0)
    assert slow_area_speed < unseen_area_speed < fast_area_speed
    assert forecast(39.0) == pytest.approx(
        [slow_area_speed, fast_area_speed, unseen_area_speed]
    )


def test_remaining_time_forecast_has_no_lookahead_leakage(spark, tmp_path, any_split):
    train_rows = [point(t, 5 * i, x=50 * i) for t in range(10) for i in range(20)]

    def predict(name, final_points):
        test_rows = [
            point(99, SECONDS_PER_DAY + 5 * i, x=50 * i) for i in range(8)
        ] + final_points
        model = forecasts.RemainingTimeModel(spark, tmp_path / name)
        tracks = Tracks.of(
            history(
                spark, train_rows + test_rows + [point(98, SECONDS_PER_DAY, speed=0.0)]
            )
        )
        return collect_tuples(
            forecasts.backtest_remaining_time(tracks, model, SECOND_DAY).predictions
        )

    short_trip = predict("short", [point(99, SECONDS_PER_DAY + 500, speed=0.0)])
    long_trip = predict("long", [point(99, SECONDS_PER_DAY + 900, x=-4000)])
    assert [row[1:3] for row in short_trip] == [
        (at(SECONDS_PER_DAY + 5 * i), 35 - 5 * i) for i in range(8)
    ]
    assert [row[3] for row in short_trip] == pytest.approx(
        [row[3] for row in long_trip[:8]]
    )
    assert short_trip[0][3] == pytest.approx(95, abs=10)


def test_clustering_recovers_synthetic_congestion_profiles(spark, tmp_path):
    rng = random.Random(3)
    true_centroids = [(3, 3, 3), (3, 9, 9), (10, 10, 3), (12, 12, 12)]
    rows = [
        (k, i, *[v + rng.gauss(0, 0.3) for v in true_centroids[k]])
        for k in range(4)
        for i in range(20)
    ]
    clustered_df = congestion.cluster_profiles(
        frame(spark, PROFILES_SCHEMA, rows), tmp_path / "centres"
    )
    assert set(collect_tuples(clustered_df, "cell_lat", "cluster_no")) == {
        (k, k) for k in range(4)
    }
    centroids = [
        row[1:] for row in collect_tuples(spark.read.parquet(str(tmp_path / "centres")))
    ]
    assert np.allclose(centroids, true_centroids, atol=0.3)


def test_equal_profiles_share_a_cluster(spark, tmp_path):
    profiles_df = frame(
        spark, PROFILES_SCHEMA, [(0, cell, 5.0, 6.0, 7.0) for cell in range(3)]
    )
    clustered_df = congestion.cluster_profiles(profiles_df, tmp_path / "centres")
    assert collect_tuples(clustered_df, "cluster_no") == [(0,)] * 3


def test_clusters_explain_most_of_the_variance(spark, data_dir):
    cells_pdf = learning.congestion_profile_clusters(spark, data_dir).toPandas()
    speeds = cells_pdf[list(congestion.PERIODS)]
    within_cluster_sse = (
        ((speeds - speeds.groupby(cells_pdf.cluster_no).transform("mean")) ** 2)
        .sum(axis=1)
        .sum()
    )
    assert within_cluster_sse <= ((speeds - speeds.mean()) ** 2).sum(axis=1).sum() / 2


def test_speed_profile_requires_five_moving_points_per_period(spark):
    speed_by_hour = {6: 2.0, 14: 4.0, 18: 6.0, 19: 30.0}
    dense_rows = [
        point(t, 3600 * hour, speed=speed)
        for hour, speed in speed_by_hour.items()
        for t in range(5)
    ]
    sparse_rows = [
        p | {"latitude": 45.9, "trip_id": p["trip_id"] + 10} for p in dense_rows[1:]
    ]
    profiles_df = congestion.speed_profiles(
        history(spark, [*dense_rows, *sparse_rows, point(9, 21_600, speed=0.5)])
    )
    assert_same_rows(
        collect_tuples(profiles_df, *congestion.PERIODS), [(2.0, 4.0, 6.0)]
    )


def test_detects_faulty_units_that_pass_validation(spark, tmp_path):
    rng, rows = random.Random(7), []
    for vehicle in range(30):
        for step in range(3 if vehicle == 4 else 150):
            north_m = 50 * (step - step % 2 if vehicle == 3 else step)
            fields = {
                "vehicle_id": vehicle,
                "gps_latitude": 45.1
                + (north_m + (vehicle != 3) * rng.gauss(0, 3)) / 111_195,
                "gps_satellites": (
                    rng.randint(4, 6) if vehicle == 2 else rng.randint(8, 12)
                ),
            }
            rows.append(
                make_reading(
                    len(rows), 5 * step, step * (62 if vehicle == 1 else 50), **fields
                )
            )
    rows += [
        make_reading(-1, 0, vehicle_id=None),
        make_reading(-2, None, "inf", vehicle_id=5, gps_hdop="inf"),
    ]
    ranked = records(
        faulty_units.detect_faulty_units(typed(spark, rows), tmp_path / "norms")
    )
    assert sorted(row["rank"] for row in ranked) == list(range(1, 31))
    suspects = {row["vehicle_id"]: row for row in ranked if row["suspect"]}
    assert {vehicle: row["rank"] <= 3 for vehicle, row in suspects.items()} == {
        1: True,
        2: True,
        3: True,
    }
    assert (suspects[1]["signal"], suspects[2]["signal"]) == (
        "odometer_scale",
        "satellites",
    )


def simulate_trip(trip_id, vertices, rng):
    """Generate GPS points every 25 to 55 metres along a polyline, with Gaussian position noise."""
    points, offset_m = [], rng.uniform(0, 40)
    for start, end in zip(vertices, vertices[1:]):
        length = abs(end - start)
        while offset_m < length:
            true_position = start + (end - start) * offset_m / length
            noisy_position = true_position + complex(rng.gauss(0, 4), rng.gauss(0, 4))
            points.append(
                point(
                    trip_id, 5 * len(points), noisy_position.real, noisy_position.imag
                )
            )
            offset_m += rng.uniform(25, 55)
        offset_m -= length
    return points


def test_infers_streets_and_snapping_reduces_noise(spark, tmp_path):
    rng = random.Random(6)
    polylines = [
        [0j, 1000 + 0j, 1000 + 600j],
        [200 - 400j, 800 + 500j],
        [0 - 70j, 300 - 70j],
    ]
    rows = [
        p
        for t in range(90)
        for p in simulate_trip(t, polylines[t % 3][:: rng.choice([1, -1])], rng)
    ]
    outlier = point(0, 2.5, 5000, 5000)
    untimed = point(1, None, 100, 3)
    snapped = records(
        streets.infer_streets_and_snap(
            history(spark, [*rows, outlier, untimed]), tmp_path / "map"
        )
    )
    assert len(snapped) == len(rows) + 2
    unmatched = [row for row in snapped if row["segment_id"] is None]
    assert outlier["latitude"] in [row["latitude"] for row in unmatched]
    assert len(unmatched) < 0.01 * len(rows)

    def distance_to_street(latitude, longitude):
        position = complex(
            (longitude + 122.4999) * 78_000, (latitude - 45.5001) * 111_000
        )
        true_segments = [
            (a, b - a) for line in polylines for a, b in zip(line, line[1:])
        ]
        return min(
            abs(position - a - d * min(max(((position - a) / d).real, 0), 1))
            for a, d in true_segments
        )

    matched = [row for row in snapped if row["segment_id"] is not None]
    raw_error = np.mean(
        [distance_to_street(row["latitude"], row["longitude"]) for row in matched]
    )
    snapped_error = np.mean(
        [
            distance_to_street(row["snapped_latitude"], row["snapped_longitude"])
            for row in matched
        ]
    )
    assert snapped_error < raw_error / 2

    segments = records(spark.read.parquet(str(tmp_path / "map")))
    true_length = sum(abs(b - a) for line in polylines for a, b in zip(line, line[1:]))
    assert sum(row["length_m"] for row in segments) == pytest.approx(
        true_length, rel=0.1
    )
    edges = [(row["from_node"], row["to_node"]) for row in segments]
    components = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(set(components.values())) == 2
