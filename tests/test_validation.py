"""Test speed calculation and validation rules on hand-computed edge cases and against a Python reference."""

from math import inf
from unittest.mock import Mock

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from fleettrail import schemas
from fleettrail.operators.readings import (
    decode_messages,
    encode_readings,
    cast_readings,
)
from fleettrail.operators.recleaning import (
    compare_rule_sets,
    prefilter_and_clean,
    deduplicate_and_clean,
)
from fleettrail.operators.rules import STANDARD_RULES, Bounds, Rule, RuleSet
from fleettrail.operators.speed import enrich
from fleettrail.operators.stable_cleaning import clean_to_fixpoint
from fleettrail.operators.validate import (
    find_rule_violations,
    clean,
    validate_readings,
    rule_report,
)
from fleettrail.queries import cleaning, steps
from fleettrail.runtime.scratch import materialize
from tests import brute_force
from tests.support import (
    MAY_2,
    NOON_UTC,
    assert_same_rows,
    at,
    frame,
    physical_plan,
    make_raw_df,
    make_reading,
    records,
    collect_tuples,
    typed,
    generate_dirty_readings,
    values,
)

LOWER_BOUNDS = {"gps_latitude": 45, "gps_longitude": -123, "gps_satellites": 3}
UPPER_BOUNDS = {"gps_latitude": 46, "gps_longitude": -122, "gps_satellites": 31}

# Each case uses a separate vehicle ID. Rows are (act_time, meters, other fields, speed, violations).
CASES = {
    "out of order, first speed borrowed": [
        (110, 150, {}, 20, ""),
        (100, 0, {}, 10, ""),
        (105, 50, {}, 10, ""),
    ],
    "trip of one reading": [(100, 0, {}, None, "")],
    "bounds are inclusive": [
        (86395, 0, LOWER_BOUNDS, 40, ""),
        (86400, 200, UPPER_BOUNDS, 40, ""),
        (86405, 250, {}, 10, "V6"),
    ],
    "a borrowed speed rejects too": [
        (100, 0, {}, 41, "V7"),
        (105, 205, {}, 41, "V7"),
        (110, 195, {}, -2, ""),
    ],
    "rejected rows stay neighbours": [
        (100, 1000, {}, -201, ""),
        (105, -5, {}, -201, "V4"),
        (110, 1100, {}, 221, "V7"),
    ],
    "borrowing goes one step, anywhere": [
        (100, 0, {}, 10, ""),
        (105, 50, {}, 10, ""),
        (110, None, {}, None, ""),
        (115, 150, {}, 4, ""),
        (120, 170, {}, 4, ""),
    ],
    "all copies go": [
        (100, 0, {}, None, "V9"),
        (100, 0, {}, 10, "V9,V10"),
        (105, 50, {}, 10, ""),
    ],
    "distance in no time": [
        (86400, 0, {}, inf, "V7"),
        (0, 10, {"opd_date": MAY_2}, inf, "V7,V10"),
    ],
    "backwards in no time": [
        (86400, 10, {}, -inf, ""),
        (0, 0, {"opd_date": MAY_2}, -inf, "V10"),
    ],
    "duplicates across trips": [
        (100, 0, {}, None, "V9"),
        ("1e2", 0, {"event_no_trip": 2}, None, "V9"),
    ],
    "zero has no sign": [("0", 0, {}, None, "V9"), ("-0", 0, {}, None, "V9,V10")],
    "bad fields": [
        (100, 0, {"gps_latitude": "abc"}, 10, "V1,V2"),
        (105, 50, {"gps_longitude": -121.9}, 10, "V3"),
        (110, 100, {"gps_satellites": None}, 10, "V5,V8"),
        (115, 150, {"gps_satellites": None, "gps_hdop": None}, 10, "V5"),
        (120, 200, {"gps_hdop": None}, 10, ""),
    ],
    "no trip, no neighbours": [
        (100, 0, {"event_no_trip": None}, None, "V1"),
        (105, 500, {"event_no_trip": None}, None, "V1"),
    ],
    "unreadable date sorts last": [
        (50, 0, {"opd_date": "bad"}, None, ""),
        (-5, 0, {}, 10, ""),
        (0, 50, {}, 10, ""),
    ],
    "NaN is missing": [(100, 0, {}, None, ""), (105, "NaN", {}, None, "")],
    "infinity minus infinity": [(100, "inf", {}, None, ""), (105, "inf", {}, None, "")],
}
CASE_ROWS = [
    (vehicle, name, *row)
    for vehicle, (name, rows) in enumerate(CASES.items())
    for row in rows
]
EDGE_READINGS = [
    make_reading(seq, time, meters, vehicle_id=vehicle, **fields)
    for seq, (vehicle, _, time, meters, fields, _, _) in enumerate(CASE_ROWS)
]
VIOLATIONS = [row[-1] for row in CASE_ROWS]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_cases(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    validated_df = validate_readings(typed(spark, EDGE_READINGS)).withColumn(
        "codes", STANDARD_RULES.violations()
    )
    actual = [
        (CASE_ROWS[seq][1], *rest)
        for seq, *rest in collect_tuples(validated_df, "seq", "speed", "codes", "kept")
    ]
    assert actual == [
        (name, speed, codes, not codes) for _, name, *_, speed, codes in CASE_ROWS
    ]


@pytest.mark.parametrize("rule", STANDARD_RULES.rules, ids=lambda rule: rule.name)
def test_each_rule_detects_violations_in_isolation(spark, rule):
    expected = [
        seq for seq, codes in enumerate(VIOLATIONS) if rule.code in codes.split(",")
    ]
    assert expected
    assert (
        values(find_rule_violations(typed(spark, EDGE_READINGS), rule.name), "seq")
        == expected
    )


def test_rejected_rows_are_counted_once(spark):
    readings_df = typed(spark, EDGE_READINGS)
    observation = Observation()
    valid_count = len(records(clean(readings_df, counts=observation)))
    total = len(VIOLATIONS)
    assert valid_count == VIOLATIONS.count("")
    assert observation.get == {
        "read": total,
        "rejected": total - valid_count,
        "loaded": valid_count,
    }
    report = {
        row["rule"]: row for row in records(rule_report(validate_readings(readings_df)))
    }
    assert report["ANY"]["broken"] == total - valid_count
    assert report["V9"]["sole_cause"] == VIOLATIONS.count("V9")
    assert report["V8"]["sole_cause"] == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_validation_matches_brute_force_in_any_row_order(spark, any_split, seed):
    rows = generate_dirty_readings(seed, 400)
    validated_df = validate_readings(typed(spark, rows[::-1]).repartition(5))
    expected = [(seq, *result) for seq, result in brute_force.judge(rows).items()]
    assert collect_tuples(validated_df, "seq", "kept", "speed") == sorted(expected)


def test_readings_are_numbered_within_their_trip(spark):
    rows = [
        make_reading(1, 9, opd_date="bad"),
        make_reading(2, 7),
        make_reading(3, 5),
        make_reading(4, 5),
    ]
    enriched_df = enrich(typed(spark, [*rows, make_reading(5, 1, vehicle_id=None)]))
    assert values(enriched_df, "row_no") == [4, 3, 1, 2, None]


def test_bounds_and_added_rules_are_loaded_from_config(spark):
    added_rule = {"code": "X1", "name": "reversing", "broken_when": "speed < 0"}
    new_rules = RuleSet.from_config(
        {"bounds": {"max_act_time": inf}, "added_rules": [added_rule]}
    )
    rows = [
        make_reading(1, 0, 50),
        make_reading(2, 5, 60),
        make_reading(3, 10, 0),
        make_reading(4, 90_000, 5),
    ]
    assert collect_tuples(
        compare_rule_sets(typed(spark, rows), STANDARD_RULES, new_rules)
    ) == [
        (3, "withdrawn", "", "X1"),
        (4, "admitted", "V6", ""),
    ]


def test_invalid_rule_config_raises():
    with pytest.raises(ValueError, match="unique"):
        STANDARD_RULES.plus(Rule("V1", "again", "true"))
    with pytest.raises(ValueError, match="bunds"):
        RuleSet.from_config({"bunds": {}})
    with pytest.raises(KeyError, match="altitude"):
        STANDARD_RULES.only("altitude")


def test_deduplication_keeps_first_of_exact_duplicates(spark):
    rows = [
        make_reading(1, 0),
        make_reading(2, 0),
        make_reading(3, 5, "50"),
        make_reading(4, 5, "50.0"),
    ]
    assert collect_tuples(
        deduplicate_and_clean(make_raw_df(spark, rows)), "seq", "speed", "copies"
    ) == [(1, 10, 2)]


def test_exact_and_key_duplicates_are_detected_in_one_shuffle_and_one_sort(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "fleettrail.operators.recleaning.materialize",
        materialize_spy := Mock(wraps=materialize),
    )
    cleaned_df = deduplicate_and_clean(
        make_raw_df(spark, generate_dirty_readings(1, 50))
    )
    step_dfs = [call.args[0] for call in materialize_spy.call_args_list] + [cleaned_df]
    plans = [physical_plan(df).rpartition("== Initial Plan ==")[2] for df in step_dfs]
    assert [(plan.count("Exchange"), plan.count("Sort [")) for plan in plans] == [
        (1, 1),
        (1, 1),
    ]


@pytest.mark.parametrize(
    "rules", [STANDARD_RULES, STANDARD_RULES.only("unique")], ids=["all", "unique"]
)
def test_deduplicate_and_clean_matches_cleaning_distinct_readings(
    spark, any_split, rules
):
    rows = generate_dirty_readings(2, 100)
    rows += rows[:10] + [row | {"seq": row["seq"] + 100} for row in rows[5:30]]
    # Synthetic edge-case and unparseable time values.
    times = [
        "0",
        "-0.0",
        "3600",
        "3.6e3",
        "3599.5",
        "inf",
        "Infinity",
        "soon",
        None,
        *["7200"] * 20,
    ]
    rows += [make_reading(200 + n, time, vehicle_id=7) for n, time in enumerate(times)]
    rows += [
        make_reading(300 + n, 5, n, vehicle_id=8, event_no_trip=n) for n in range(20)
    ]
    rows += [make_reading(seq, 5, vehicle_id=9) for seq in (None, 400)]
    rows += [
        make_reading(seq, None) | dict.fromkeys(schemas.RAW_FIELDS)
        for seq in (500, 501)
    ]
    raw_df = make_raw_df(spark, rows)
    columns = [*schemas.CLEAN_COLUMNS, "copies"]
    grouped = raw_df.groupBy(*schemas.RAW_FIELDS)
    deduplicated_df = grouped.agg(
        F.min("seq").alias("seq"), F.count("*").alias("copies")
    )
    expected = collect_tuples(
        clean(cast_readings(materialize(deduplicated_df)), rules), *columns
    )
    assert collect_tuples(deduplicate_and_clean(raw_df, rules), *columns) == expected
    assert {row[-1] for row in expected} >= {1, 2, 3, 20}


def test_deduplicate_and_clean_handles_empty_input(spark):
    assert collect_tuples(deduplicate_and_clean(make_raw_df(spark, []))) == []


def test_prefiltering_invalid_odometer_keeps_next_reading(spark):
    rows = [
        make_reading(1, 100, 1000),
        make_reading(2, 105, -5),
        make_reading(3, 110, 1100),
    ]
    cleaned_df = prefilter_and_clean(typed(spark, rows))
    assert collect_tuples(cleaned_df, "seq", "speed", "rescued") == [
        (1, 10, False),
        (3, 10, True),
    ]


@pytest.mark.parametrize(("seed", "count", "trips"), [(1, 900, 3), (2, 2400, 60)])
def test_fixpoint_cleaning_matches_brute_force(spark, any_split, seed, count, trips):
    rows = generate_dirty_readings(seed, count, trips)
    expected = brute_force.clean_repeatedly(rows)
    assert max(dropped_round or 0 for _, dropped_round, _ in expected) > 5
    assert_same_rows(collect_tuples(clean_to_fixpoint(typed(spark, rows))), expected)


def test_odometer_jump_can_require_one_iteration_per_reading(spark):
    rows = [
        make_reading(seq, 5 * seq, 10 * seq + (10**9 if seq > 1 else 0))
        for seq in range(3000)
    ]
    result_df = clean_to_fixpoint(typed(spark, rows), Bounds())
    assert values(result_df, "dropped_round") == [None, None, *range(1, 2999)]


def test_corrupt_messages_are_flagged_and_invalid_values_only_null_their_field(spark):
    # Synthetic payloads, deliberately corrupted.
    payloads = [
        b' {"VEHICLE_ID": "12", "EVENT_NO_TRIP": 12.5,\n"METERS": 1, "METERS": " 7 ", "meters": 9} ',
        b'{"OPD_DATE": NaN, "METERS": 1e999, "DIAG": {"VEHICLE_ID": 5}}',
        b'{"OPD_DATE": "NaN", "METERS": [1], "VEHICLE_ID": true}',
        b'{"VEHICLE_ID": 1, "NOTE": "caf\xe9"}',
        b'{"VEHICLE_ID": 1}{"VEHICLE_ID": 2}',
        b'[{"VEHICLE_ID": 1}]',
        b'{"VEHICLE_ID": 1, "METERS": 2',
        b"null",
        b" ",
        b"",
    ]
    rows = [(seq, seq, NOON_UTC, payload) for seq, payload in enumerate(payloads)]
    decoded_df = decode_messages(frame(spark, schemas.MESSAGES_SCHEMA, rows))
    assert collect_tuples(
        decoded_df, "seq", "corrupt", "vehicle_id", "trip_id", "opd_date", "meters"
    ) == [
        (0, False, 12, None, None, 7),
        (1, False, None, None, None, inf),
        (2, False, None, None, "NaN", None),
        *[(seq, True, None, None, None, None) for seq in range(3, 9)],
    ]


def test_encode_decode_round_trip_is_lossless(spark):
    rows = [
        *EDGE_READINGS,
        make_reading(99, " 5\n", 'ü"\\', vehicle_id=2**63 - 1, gps_hdop=None),
    ]
    encoded_df = encode_readings(make_raw_df(spark, rows)).selectExpr(
        "seq", "BINARY(payload) AS payload"
    )
    columns = ("seq", *schemas.TYPED_FIELDS)
    decoded_rows = collect_tuples(decode_messages(encoded_df), *columns)
    assert decoded_rows == collect_tuples(typed(spark, rows), *columns)
    assert decoded_rows[-1][-1] == at(5)


def test_cleaning_plan_has_one_scan_two_shuffles_and_no_python_udfs(spark, data_dir):
    plan = physical_plan(cleaning.clean_breadcrumbs(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert "Python" not in plan


def test_row_level_rule_prunes_unused_columns(spark, data_dir):
    plan = physical_plan(steps.rule_latitude(spark, data_dir))
    assert "struct<seq:bigint,gps_latitude:string>" in plan
    assert "Exchange" not in plan
    assert sum("RLIKE" in line for line in plan.splitlines()) == 1
