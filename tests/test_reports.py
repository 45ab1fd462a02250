"""Report tests on small synthetic inputs, with hand-computed results for ties and boundary values."""

import math
from datetime import UTC, date, datetime, timedelta

from fleettrail import schemas
from fleettrail.analytics import feed, quality, tracks, traffic, trips
from fleettrail.functions.geo import EARTH_RADIUS_M
from fleettrail.operators.batches import BatchPolicy
from fleettrail.operators.points import Tracks, compact
from tests.support import (
    MAY_1,
    MAY_2,
    NOON_UTC,
    assert_same_rows,
    at,
    frame,
    history,
    make_message,
    point,
    make_raw_df,
    make_reading,
    record_json,
    collect_tuples,
    typed,
)

FIRST_OF_MAY = date(2025, 5, 1)
# Start of that day in the fleet's time zone, expressed in UTC.
LOCAL_MIDNIGHT = datetime(2025, 5, 1, 7, tzinfo=UTC)


def test_message_outcomes_respect_window_and_batch_boundaries(spark):
    next_window = NOON_UTC + timedelta(minutes=20)
    last_in_window = next_window - timedelta(microseconds=1)
    # The fourth payload is deliberately corrupt.
    rows = [
        make_message(make_reading(1, 0)),
        make_message(make_reading(2, 0)),
        (3, 3, NOON_UTC, b""),
        (4, 4, NOON_UTC, b"{"),
    ]
    rows += [
        make_message(make_reading(5, 0, arrived_at=last_in_window)),
        (6, 6, next_window, b""),
    ]
    counts = feed.summarise_message_outcomes(
        frame(spark, schemas.MESSAGES_SCHEMA, rows), BatchPolicy(size=2)
    )
    assert collect_tuples(counts) == [
        (NOON_UTC, 5, 1, 2, 1, 3, 1),
        (next_window, 1, 1, 0, 0, 0, 0),
    ]


def test_preview_skips_blank_lines_and_keeps_malformed_lines(spark):
    lines = [
        (9, "a", "{}"),
        (1, "a", " \t"),
        (5, "a", "{"),
        (7, "a", "null"),
        (2, "b", "{}"),
        (3, "c", ""),
    ]
    preview = feed.preview_archive(frame(spark, schemas.ARCHIVE_LINES_SCHEMA, lines))
    assert collect_tuples(preview) == [
        ("a", 1, 5, "{", 3),
        ("a", 2, 7, "null", 3),
        ("b", 1, 2, "{}", 1),
    ]


def test_batch_boundary_mismatches_include_missed_duplicates_and_changed_speeds(spark):
    samples = [(0, 0), (10, 100), (20, 300), (30, 350), (30, 350)]
    rows = [
        make_message(make_reading(seq, *sample)) for seq, sample in enumerate(samples)
    ]
    mismatches = feed.find_batch_boundary_mismatches(
        frame(spark, schemas.MESSAGES_SCHEMA, rows), BatchPolicy(size=2)
    )
    assert collect_tuples(
        mismatches, "seq", "effect", "batched_speed", "whole_speed"
    ) == [
        (2, "speed_differs", 5, 20),
        (3, "only_batched", 5, 5),
        (4, "only_batched", None, None),
    ]


def test_reconciliation_matches_duplicates_one_to_one(spark):
    first, second, third = (
        record_json(make_reading(0, seconds)) for seconds in (0, 5, 10)
    )
    snapshots = frame(
        spark,
        schemas.SNAPSHOT_FILES_SCHEMA,
        [("a", f"[{first},{first},{second}]"), ("b", f"[{third}")],
    )
    lines = frame(
        spark,
        schemas.ARCHIVE_LINES_SCHEMA,
        [(n, "f", line) for n, line in enumerate([first, third, "{"])],
    )
    assert collect_tuples(feed.reconcile_reading_counts(snapshots, lines)) == [
        (1, 1, 3, 2, 1, 2, 1)
    ]


def test_vehicle_coverage_compares_ids_as_strings(spark):
    roster = frame(
        spark, "line_no bigint, requested_id string", enumerate(["1", "1", "02"])
    )
    rows = [
        make_reading(1, 0),
        make_reading(2, 0, opd_date=MAY_2),
        make_reading(3, 0, vehicle_id=2, opd_date="unknown"),
    ]
    assert collect_tuples(
        feed.classify_vehicle_coverage(
            roster, typed(spark, [*rows, make_reading(4, 0, vehicle_id=None)])
        )
    ) == [
        ("02", "silent", 0, 0, None),
        ("1", "active", 2, 2, date(2025, 5, 2)),
        ("2", "unlisted", 1, 0, None),
    ]


def test_arrival_delay_thresholds_are_exclusive(spark):
    delays = [-1, 0, 3600, 3601]
    rows = [
        make_reading(n, 60, arrived_at=LOCAL_MIDNIGHT + timedelta(seconds=60 + d))
        for n, d in enumerate(delays)
    ]
    profile = feed.compute_arrival_delays(typed(spark, [*rows, make_reading(9, None)]))
    assert_same_rows(
        collect_tuples(profile),
        [(FIRST_OF_MAY, 4, 1, 1, 1800.0, 3600.85, 3600.97, 3601.0)],
    )


def test_top_violated_rule_breaks_ties_by_rule_order(spark):
    rows = [
        make_reading(1, 0),
        make_reading(2, 5, gps_satellites=2),
        make_reading(3, 10, gps_latitude=44),
        make_reading(4, 15),
    ]
    reject_rates = quality.compute_daily_reject_rates(
        typed(spark, [*rows, make_reading(5, 0, vehicle_id=2)])
    )
    assert collect_tuples(reject_rates) == [
        (1, FIRST_OF_MAY, 4, 2, 0.5, "V2", 1),
        (2, FIRST_OF_MAY, 1, 0, 0, None, 0),
    ]


def test_classifies_duplicate_groups(spark):
    later_arrival = NOON_UTC + timedelta(seconds=1.5)
    rows = [
        make_reading(1, 0),
        make_reading(2, "0.0", arrived_at=later_arrival),
        make_reading(3, 5),
        make_reading(4, 5, 1),
        make_reading(7, 15),
    ]
    rows += [make_reading(5, 10), make_reading(6, 10, 1, event_no_trip=None)]
    assert collect_tuples(quality.classify_duplicate_groups(typed(spark, rows))) == [
        (1, 1, MAY_1, 0, 2, 1, "repeat", 1.5),
        (3, 1, MAY_1, 5, 2, 2, "conflict", 0),
        (5, 1, MAY_1, 10, 2, 2, "cross_trip", 0),
    ]


def test_field_profile_distinguishes_null_unparseable_and_infinite_values(spark):
    rows = [
        make_reading(seq, 0, text)
        for seq, text in enumerate([None, "", "NaN", "-inf", "5", "5.0", "-2"])
    ]
    profile = quality.profile_fields(make_raw_df(spark, rows)).filter(
        "field = 'meters'"
    )
    assert collect_tuples(profile) == [(FIRST_OF_MAY, "meters", 1, 2, 1, 3, 2, -2, 5)]


def test_weak_gps_threshold_is_exclusive_and_averages_ignore_invalid_values(spark):
    gps_fixes = [(7, 1), (6, 2), (None, 0), (32, "inf")]
    rows = [
        make_reading(seq, 0, gps_satellites=count, gps_hdop=hdop)
        for seq, (count, hdop) in enumerate(gps_fixes)
    ]
    cells = quality.compute_gps_reception_by_cell(
        typed(spark, [*rows, make_reading(9, 0, gps_latitude=46.01)])
    )
    assert collect_tuples(cells) == [(9100, -24_500, 4, 1, 2, 6.5, 1.5)]


def test_odometer_ratio_min_distance_and_max_gap_are_inclusive(spark):
    samples = [(0, 0), (10, 20), (20, 39), (31, 139)]
    rows = [
        make_reading(n, *sample, gps_latitude=45.5 + n / 1000)
        for n, sample in enumerate(samples)
    ]
    gps_distance_m = math.radians(0.001) * EARTH_RADIUS_M
    assert_same_rows(
        collect_tuples(quality.compute_odometer_ratios(typed(spark, rows))),
        [(1, 1, 20.0, gps_distance_m, gps_distance_m / 20, True)],
    )


def test_trip_summary_ignores_odometer_resets_and_includes_max_plausible_speed(spark):
    rows = [
        make_reading(seq, 10 * seq, meters)
        for seq, meters in enumerate([1000, 1400, 0, 100])
    ]
    assert collect_tuples(
        trips.summarise_trips(
            typed(spark, [*rows, make_reading(9, 5, event_no_trip=2)])
        )
    ) == [
        (1, 1, 4, at(0), at(30), 30, 500, 30, 40),
        (1, 2, 1, at(5), at(5), 0, 0, None, None),
    ]


def test_harsh_change_threshold_and_max_gap_are_inclusive(spark):
    speeds = {0: 0.0, 10: 20.0, 15: 10.1, 16: 8.0, 27: 40.0, 28: 45.0, 29: None}
    changes = tracks.find_harsh_changes(
        Tracks.of(history(spark, [point(1, t, speed=v) for t, v in speeds.items()]))
    )
    actual = collect_tuples(changes, "tstamp", "acceleration", "kind")
    assert_same_rows(actual, [(at(10), 2.0, "accelerate"), (at(16), -2.1, "brake")])


def test_sustained_speed_ranking_ignores_spikes_and_prefers_earliest_on_ties(spark):
    def make_track(trip_id, interval, speeds):
        return [
            point(trip_id, interval * i, speed=float(speed))
            for i, speed in enumerate(speeds)
        ]

    rows = (
        make_track(4, 15, [9] * 6)
        + make_track(3, 5, [1, 9, 9, 40, 9, 9])
        + make_track(2, 15.1, [30] * 5)
        + make_track(1, 5, [30] * 4)
    )
    assert collect_tuples(
        tracks.rank_by_sustained_speed(Tracks.of(history(spark, rows)))
    ) == [
        (FIRST_OF_MAY, 1, 3, 9, at(5)),
        (FIRST_OF_MAY, 2, 4, 9, at(0)),
    ]


def test_resampling_interpolates_gaps_up_to_one_minute(spark):
    rows = [
        point(1, seconds) | {"latitude": 45 + seconds / 1000}
        for seconds in (5, 65, 126, 130)
    ]
    ticks = collect_tuples(
        tracks.resample_tracks(Tracks.of(history(spark, rows))),
        "tick",
        "latitude",
        "observed",
    )
    assert_same_rows(
        ticks, [(at(t), 45 + t / 1000, t == 130) for t in (10, 20, 30, 40, 50, 60, 130)]
    )


def test_speed_cube_subtotals_count_distinct_trips(spark):
    rows = [
        point(1, 3599, speed=0.5),
        point(1, 3600, speed=40.0),
        point(2, 3600, speed=40.1),
    ]
    assert collect_tuples(
        traffic.build_weekly_speed_cube(compact(history(spark, rows)))
    ) == [
        (weekday, *hour_metrics)
        for weekday in (4, None)
        for hour_metrics in [
            (0, 1, 1, 0.5, 0.5, 1),
            (1, 1, 1, 40, 40, 0),
            (None, 2, 1, 20.25, 40, 0.5),
        ]
    ]


def test_median_speed_is_interpolated_for_even_counts(spark):
    rows = [
        point(1, seconds, speed=speed)
        for seconds, speed in enumerate([1.0, 2.0, 9.0, -1.0])
    ]
    cells = traffic.compute_speed_by_cell(
        compact(history(spark, [*rows, point(2, 0, y=200, speed=4.0)])), [100, 1000]
    )
    assert collect_tuples(cells) == [
        (100, 4550, -12_250, 4, 2, 4, 3),
        (1000, 45_500, -122_500, 3, 1, 4, 2),
        (1000, 45_501, -122_500, 1, 1, 4, 4),
    ]


def test_journeys_require_two_distinct_timestamps_and_deduplicate_endpoints(spark):
    rows = [
        point(trip_id, seconds, y=1200 * (seconds > 0))
        for trip_id in (1, 2)
        for seconds in (0, 100 * trip_id)
    ]
    rows += [point(2, 200, y=5000, speed=1.0), point(3, 0), point(3, 0), point(3, None)]
    journeys = collect_tuples(traffic.compute_journey_times(history(spark, rows)))
    assert_same_rows(
        journeys, [(4550, -12_250, 4551, -12_250, 2, 100.0, 150.0, 190.0, 200.0)]
    )


def test_slow_trip_threshold_is_exclusive_and_sparse_cells_are_ignored(spark):
    baseline_rows = [point(9, n, speed=10.0) for n in range(10)] + [
        point(8, n, y=900, speed=n + 0.5) for n in range(10)
    ]
    new_rows = [
        point(1, 0, speed=5.0),
        point(1, 5, speed=0.5),
        point(1, 9, y=900),
        point(2, 0, speed=4.0),
    ]
    valid_readings = frame(
        spark,
        schemas.CLEAN_READINGS_SCHEMA,
        [row | {"vehicle_id": 7} for row in new_rows],
    )
    flagged_trips = traffic.flag_slow_trips(
        valid_readings, compact(history(spark, baseline_rows))
    )
    assert collect_tuples(flagged_trips) == [
        (7, 1, 1, 5, 10, 0.5, False),
        (7, 2, 1, 4, 10, 0.4, True),
    ]


def test_busiest_cells_share_threshold_is_inclusive(spark):
    rows = [point(1, None)] * 5 + [point(1, 0, y=100)] * 2 + [point(1, 0, y=200)]
    cells = traffic.find_busiest_cells(history(spark, rows), one_in=4)
    assert collect_tuples(cells) == [
        (227_500, -612_500, 5, 8),
        (227_505, -612_500, 2, 8),
    ]
