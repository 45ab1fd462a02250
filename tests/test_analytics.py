"""Test analytics on small synthetic inputs: boundaries, ties, and brute-force comparisons."""

import math
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, count_distinct, expr, lit

from fleettrail.analytics import feed, quality, routes, stops, tracks, traffic, trips
from fleettrail.analytics.bunching import find_bunched_trips
from fleettrail.analytics.overlaps import find_overlapping_trips
from fleettrail.functions.geo import cell_id, decode_cell_id, great_circle_m
from fleettrail.operators.components import label_components
from fleettrail.operators.frames import ROWS_PER_TASK_KEY
from fleettrail.operators.points import Tracks, compact
from fleettrail.operators.shortest_paths import shortest_path_costs
from fleettrail.operators.simplify import simplify_tracks
from fleettrail.queries import operations
from fleettrail.schemas import ARCHIVE_LINES_SCHEMA
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    frame,
    history,
    physical_plan,
    point,
    make_reading,
    collect_tuples,
    typed,
)

SUMMARIES_SCHEMA = (
    "vehicle_id bigint, trip_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, "
    "distance_m double"
)


def make_tracks(spark, points):
    return Tracks.of(history(spark, points))


def test_overlapping_trips_match_brute_force(spark, any_split):
    rng = random.Random(4)
    intervals = []
    for trip in rng.sample(range(-500, 500), 300):
        start = rng.randrange(60)
        intervals.append(
            (
                rng.choice([1, 1, rng.randrange(40)]),
                trip,
                start,
                start + rng.randrange(12),
            )
        )
    expected = []
    for vehicle, trip, start, end in intervals:
        overlaps = [
            (max(start, other[2]) - min(end, other[3]), other[1])
            for other in intervals
            if other[0] == vehicle
            and other[1] != trip
            and min(end, other[3]) > max(start, other[2])
        ]
        if overlaps:
            expected.append(
                (vehicle, trip, len(overlaps), -min(overlaps)[0], min(overlaps)[1])
            )
    summaries_df = frame(
        spark, SUMMARIES_SCHEMA, [(v, t, at(a), at(b), 0.0) for v, t, a, b in intervals]
    )
    assert collect_tuples(find_overlapping_trips(summaries_df)) == sorted(expected)


def test_daily_usage_counts_overlapping_intervals_once(spark):
    intervals = [
        (0, 100),
        (10, 20),
        (90, 120),
        (200, 200),
        (86_000, 86_500),
        (86_400, 86_410),
    ]
    rows = [
        (1, trip, at(start), at(end), 1.0)
        for trip, (start, end) in enumerate(intervals)
    ]
    assert collect_tuples(
        trips.compute_daily_usage(frame(spark, SUMMARIES_SCHEMA, rows))
    ) == [
        (1, date(2025, 5, 1), 5, 5, 620, 85_880, 5),
        (1, date(2025, 5, 2), 1, 1, 10, 0, 6),
    ]


def test_gaps_count_only_rejected_readings_strictly_inside(spark):
    valid_rows = [
        make_reading(seq, second) for seq, second in enumerate([10, 40, 71, 110])
    ]
    invalid_rows = [
        make_reading(10 + i, second, gps_satellites=0)
        for i, second in enumerate([0, 80, 80, 200])
    ]
    boundary_row = make_reading(20, 40, opd_date="01may2025:00:00:00")
    gaps_df = trips.find_gaps(typed(spark, [*valid_rows, *invalid_rows, boundary_row]))
    assert collect_tuples(gaps_df, "gap_s", "rejected_inside", "cause") == [
        (31, 0, "silence"),
        (39, 2, "rejected"),
    ]


def test_last_known_position_expires_after_ten_minutes(spark):
    rows = [make_reading(1, 300), make_reading(2, 1500.5, event_no_trip=2)]
    assert collect_tuples(
        trips.sample_last_known_positions(typed(spark, rows)), "as_of", "seq", "age_s"
    ) == [
        *[(at(300 + age), 1, age) for age in (0, 300, 600)],
        (at(1800), 2, 299.5),
        (at(2100), 2, 599.5),
    ]


def test_missing_positions_are_interpolated_over_short_gaps_only(spark):
    latitudes = {0: None, 10: 45.0, 25: 0, 55: None, 70: 45.4, 100: None, 131: 45.5}
    rows = [
        make_reading(second, second, gps_latitude=latitude)
        for second, latitude in latitudes.items()
    ]
    assert_same_rows(
        collect_tuples(
            quality.interpolate_missing_positions(typed(spark, rows)),
            "seq",
            "before_seq",
            "after_seq",
            "latitude",
        ),
        [
            (0, None, 10, None),
            (25, 10, 70, 45.1),
            (55, 10, 70, 45.3),
            (100, 70, 131, None),
        ],
    )


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark):
    lines = [
        (1, "a", '{"K": 1, "K": "1", "METERS": {"K": 2}}'),
        (2, "b", r'{"\u004b": "x", "k": []}'),
    ]
    assert collect_tuples(
        feed.detect_schema_drift(
            frame(spark, ARCHIVE_LINES_SCHEMA, [*lines, (3, "b", "[]")])
        )
    ) == [
        ("a", "K", "string", 1, False, True),
        ("a", "METERS", "object", 1, True, True),
        ("b", "K", "string", 1, False, False),
        ("b", "k", "array", 1, False, True),
    ]


def test_daily_volume_reports_days_without_rows(spark):
    rows = [point(1, second) for second in range(8)] + 2 * [point(2, 2 * 86_400)]
    assert collect_tuples(feed.flag_daily_volume_anomalies(history(spark, rows))) == [
        (date(2025, 5, 1), 8, 8, 1, None, False, False),
        (date(2025, 5, 2), 0, 0, 0, 8, True, False),
        (date(2025, 5, 3), 2, 1, 1, 4, False, True),
    ]


def test_trip_stays_active_across_days_without_rows(spark):
    rows = [point(1, 86_399), point(1, 2 * 86_400 + 60), point(2, 86_400), point(3, 0)]
    minute_counts = collect_tuples(traffic.count_active_trips(history(spark, rows)))
    assert len(minute_counts) == 1 + 1 + 1440 + 2
    assert minute_counts[:4] == [
        (at(0), 1, 1, 1, True),
        (at(86_340), 1, 1, 0, False),
        (at(86_400), 2, 1, 1, True),
        (at(86_460), 1, 0, 0, False),
    ]


def test_dwell_ends_at_non_stationary_point_or_long_gap(spark):
    speeds = {
        0: 0.0,
        15: 0.5,
        20: None,
        25: 0.0,
        85: 0.0,
        146: 0.0,
        160: 0.0,
        165: -0.1,
        170: 0.0,
    }
    rows = [point(1, second, speed=speed) for second, speed in speeds.items()]
    dwells_df = tracks.find_dwells(make_tracks(spark, rows))
    assert collect_tuples(dwells_df, "start_time", "end_time") == [
        (at(0), at(15)),
        (at(25), at(85)),
    ]


def test_bunching_thresholds_are_inclusive_and_span_midnight(spark, any_split):
    stationary_points = [point(1, 86_340 + second) for second in range(0, 60, 2)]
    other_points = [point(2, 86_428, x=49), point(3, 86_428.5), point(4, 86_360, y=51)]
    assert collect_tuples(
        find_bunched_trips(make_tracks(spark, stationary_points + other_points))
    ) == [
        (1, 30, 1, 1, 2, 1),
        (2, 1, 1, 2, 1, 1),
        (3, 1, 1, 1, 2, 1),
    ]


def test_bunching_is_detected_across_box_and_region_boundaries(
    spark, any_split, setting
):
    setting(ROWS_PER_TASK_KEY, 200)
    rng = random.Random(3)
    rows = [
        point(
            trip,
            20 * step + rng.randrange(20),
            25 * step + rng.uniform(0, 90),
            20 * step + 25 * trip,
        )
        for trip in range(3)
        for step in range(300)
    ]
    own_df = history(spark, rows).alias("own")
    other_df = history(spark, rows).alias("other")
    distance_m = great_circle_m(
        own_df.latitude, own_df.longitude, other_df.latitude, other_df.longitude
    )
    time_condition = expr(
        "own.trip_id != other.trip_id AND abs(own.tstamp - other.tstamp) <= INTERVAL 30 SECONDS"
    )
    pairs_by_trip = own_df.join(other_df, time_condition & (distance_m <= 50)).groupBy(
        "own.trip_id"
    )
    assert collect_tuples(
        find_bunched_trips(make_tracks(spark, rows)),
        "trip_id",
        "near_points",
        "other_trips",
    ) == collect_tuples(
        pairs_by_trip.agg(count_distinct("own.tstamp"), count_distinct("other.trip_id"))
    )


def test_bunching_ignores_duplicates_and_invalid_points(spark, any_split):
    rows = [point(trip, second) for trip in (1, 2, 2, None) for second in range(10)] + [
        point(1, None)
    ]
    for second, value in enumerate([None, math.nan, math.inf, -math.inf], 10):
        rows += [
            point(1, second) | {"latitude": value},
            point(2, second) | {"longitude": value},
        ]
    assert collect_tuples(find_bunched_trips(make_tracks(spark, rows))) == [
        (1, 14, 10, 1, 2, 10),
        (2, 14, 10, 1, 1, 10),
    ]
    assert collect_tuples(find_bunched_trips(make_tracks(spark, []))) == []


def test_simplification_matches_recursive_douglas_peucker(spark, any_split):
    rng = random.Random(2)
    paths = [[(0, 0)], [(0, 0), (0, 0)], [(3 * i, 0) for i in range(40)]]
    paths.append([(0, 0), (90, 0), (90, 0), (45, 1), (90, 0), (0, 0)])
    for length in (3, 25, 90):
        paths.append(
            [(30 * i + rng.gauss(0, 40), 200 * math.sin(i / 9)) for i in range(length)]
        )
    input_tracks = [
        [point(t, 5 * i, *xy) for i, xy in enumerate(path)]
        for t, path in enumerate(paths)
    ]
    rows = [p for track in input_tracks for p in track] + [
        point(0, None),
        input_tracks[-1][4],
    ]
    expected = [
        (p["trip_id"], p["tstamp"])
        for track in input_tracks
        for p in brute_force.douglas_peucker(track)
    ]
    assert (
        collect_tuples(simplify_tracks(make_tracks(spark, rows)), "trip_id", "tstamp")
        == expected
    )


def test_connected_components_of_paths_stars_and_isolated_nodes(spark, any_split):
    rng = random.Random(9)
    edges = [(n, n + 1) for n in range(150)] + [(200, n) for n in range(200, 260)]
    edges += [(rng.randrange(300, 420), rng.randrange(300, 420)) for _ in range(70)]
    labelled_df = label_components(
        spark.range(430), "id", frame(spark, "a bigint, b bigint", edges), "c"
    )
    labels = dict(collect_tuples(labelled_df, "id", "c"))
    min_node_by_label = {label: node for node, label in reversed(labels.items())}
    actual = {node: min_node_by_label[label] for node, label in labels.items()}
    assert actual == brute_force.find_connected_components(range(430), edges)


@pytest.mark.parametrize("tile_cells", [5, 160])
def test_shortest_path_costs_match_bellman_ford(spark, tile_cells):
    rng = random.Random(5)
    cells = [(north, east) for north in range(-5, 5) for east in range(-5, 5)]
    edges = [
        (*a, *b, float(rng.randrange(30)))
        for a in cells
        for b in cells
        if 0 < math.dist(a, b) < 2 and rng.random() < 0.45
    ]
    min_costs = {(0, 0): 0.0}
    for _ in cells:
        for *endpoints, cost in edges:
            candidate_cost = min_costs.get(tuple(endpoints[:2]), math.inf) + cost
            if candidate_cost < min_costs.get(tuple(endpoints[2:]), math.inf):
                min_costs[tuple(endpoints[2:])] = candidate_cost
    edges_df = frame(spark, "a int, b int, c int, d int, cost double", edges)
    graph_df = edges_df.select(
        cell_id(edges_df.a, edges_df.b).alias("cell"),
        cell_id(edges_df.c, edges_df.d).alias("next_cell"),
        "cost",
    )
    source_df = spark.range(1).select(cell_id(lit(0), lit(0)).alias("cell"))
    costs_df = shortest_path_costs(graph_df, source_df, tile_cells).withColumns(
        decode_cell_id(col("cell"))
    )
    assert len(min_costs) > 50
    assert collect_tuples(costs_df, "cell_lat", "cell_lon", "cost") == sorted(
        (*c, v) for c, v in min_costs.items()
    )


def test_adjacent_dense_cells_form_one_stop(spark):
    def make_stationary_points(north, east, trip_ids):
        position = {
            "latitude": 45.5001 + north / 5000,
            "longitude": -122.4999 + east / 5000,
        }
        return [
            point(trip, 100 * north + east, speed=0.0) | position for trip in trip_ids
        ]

    diagonal_points = [
        p
        for step in range(6)
        for p in make_stationary_points(step, 9 - step, [step, 7, 8])
    ]
    rows = (
        diagonal_points
        + make_stationary_points(0, 11, [1, 2, 3])
        + make_stationary_points(0, 10, [1, 2])
    )
    stops_df = stops.discover_stops(compact(history(spark, rows)))
    assert collect_tuples(
        stops_df, "cell_lat", "cell_lon", "cells", "points", "trips"
    ) == [
        (227_500, -612_491, 6, 18, 8),
        (227_500, -612_489, 1, 3, 3),
    ]


def test_bunching_increases_expected_wait(spark):
    arrivals = [0, 0, 600, 86_400]
    rows = [
        point(trip, t + offset_s, speed=0.0)
        for trip, t in enumerate(arrivals)
        for offset_s in (0, 20)
    ]
    headways_df = stops.headways(compact(history(spark, rows)))
    assert collect_tuples(headways_df, "headways", "mean_s", "expected_wait_s") == [
        (2, 300, 300)
    ]


@pytest.fixture(scope="module")
def wandering_trips():
    """Return points of overlapping trips on one street, with skipped cells, detours and duplicates."""
    rng = random.Random(11)
    rows = []
    for trip in range(350):
        start, length = rng.choice(
            [(0, 12), (rng.randrange(90), rng.choice([1, 3, 4, 5, 8, 12]))]
        )
        cells = [
            (east, 0) for east in range(start, start + length) if rng.random() < 0.93
        ]
        for east, north in [
            *cells,
            *rng.choice([[(start, 0)], [(start, rng.randrange(4))]]),
        ]:
            position = {
                "latitude": 45.501 + north / 500,
                "longitude": -122.499 + east / 500,
            }
            rows.append(point(trip, rng.choice([None, 0]), speed=None) | position)
    return rows


def test_route_families_match_brute_force(spark, wandering_trips, any_split):
    edges = [
        pair
        for pair, similarity in brute_force.compute_jaccard_similarities(
            wandering_trips
        ).items()
        if similarity >= 0.75
    ]
    family_by_trip = brute_force.find_connected_components(range(350), edges)
    family_sizes = Counter(family_by_trip.values())
    routes_df = routes.group_into_routes(history(spark, wandering_trips))
    assert collect_tuples(routes_df, "trip_id", "family_id", "family_trips") == [
        (trip, family_by_trip[trip], family_sizes[family_by_trip[trip]])
        for trip in range(350)
    ]


def test_similar_trips_have_correct_scores_and_match_counts(spark, wandering_trips):
    matches = {
        p: similarity
        for p, similarity in brute_force.compute_jaccard_similarities(
            wandering_trips
        ).items()
        if similarity >= 0.6
    }
    actual = collect_tuples(routes.find_similar_trips(history(spark, wandering_trips)))
    assert len(set(actual)) == len(actual)
    assert all(matches[trip, other] == similarity for trip, other, similarity in actual)
    expected_counts = {
        trip: min(5, count)
        for trip, count in Counter(trip for trip, _ in matches).items()
    }
    assert Counter(trip for trip, _, _ in actual) == expected_counts


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (operations.dwell_episodes, 1),
        (operations.harsh_speed_changes, 1),
        (operations.trip_resample, 1),
        (operations.track_simplify, 1),
        (operations.trip_summary, 2),
        (operations.reporting_gaps, 2),
    ],
)
def test_per_trip_transformations_share_one_shuffle(spark, data_dir, query, shuffles):
    plan = physical_plan(query(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
