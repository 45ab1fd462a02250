"""Test column expressions. All malformed inputs are synthetic."""

import json
import math
import random
from datetime import UTC, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from fleettrail.functions import clock, geo, json_text, numbers
from tests.support import frame, values


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_ansi_mode(request, setting):
    setting("spark.sql.ansi.enabled", request.param)


def evaluate(spark, function, inputs, data_type="string"):
    df = frame(spark, f"seq int, input {data_type}", enumerate(inputs)).repartition(1)
    return values(df.select("seq", function(col("input")).alias("output")), "output")


def check(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, function, expected, data_type))) == expected
    )


def test_parse_number_accepts_supported_formats(spark, any_ansi_mode):
    expected = {
        "5": 5,
        "+5.0": 5,
        " \t5\r\n": 5,
        "\x0b5\x0c": 5,
        "5.": 5,
        "-.5": -0.5,
        "1E+2": 100,
    }
    expected |= {"007": 7, "inf": math.inf, " -INFINITY ": -math.inf, "+Inf": math.inf}
    check(spark, numbers.parse_number, expected | {"1e999": math.inf})


def test_parse_number_returns_null_for_invalid_input(spark, any_ansi_mode):
    invalid = [
        "",
        " ",
        "NaN",
        "nan",
        "1d",
        "12f",
        "0x1F",
        "0x1p3",
        "0X1P3",
        "1_0",
        "4,5",
        "--",
        "1e",
    ]
    invalid += [
        ".",
        "１２",
        "45.5°",
        "5\N{NBSP}",
        "5\N{LINE SEPARATOR}",
        "\x005",
        "5\x00",
    ]
    invalid += ["1 2", "infinit", None]
    check(spark, numbers.parse_number, dict.fromkeys([*invalid, "7F3A" * 5000]))


def test_parse_id_accepts_only_plain_64_bit_integers(spark, any_ansi_mode):
    expected = {
        "12": 12,
        "+12": 12,
        "-012": -12,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    check(
        spark,
        numbers.parse_id,
        expected | dict.fromkeys(["12.5", "12.0", " 12", "12\n", "U-9", ""]),
    )


def test_parse_service_date(spark, any_ansi_mode):
    expected = {
        "01MAY2025:00:00:00": datetime(2025, 5, 1),
        "1may2025:1:2:3": datetime(2025, 5, 1, 1, 2, 3),
        "29Feb2024:23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "09MAR2025:02:30:00": datetime(2025, 3, 9, 2, 30),
        "01JAN1678:00:00:00": datetime(1678, 1, 1),
        "31DEC2261:00:00:00": datetime(2261, 12, 31),
    }
    invalid_dates = [
        "29FEB2025",
        "31NOV2025",
        "00MAY2025",
        "30OKT2025",
        "30OCT25",
        "31DEC1677",
        "01JAN2262",
    ]
    invalid_times = [
        "24:00:00",
        "00:60:00",
        "00:00:60",
        "00:00",
        "00:00:00 ",
        "00:00:00\n",
        "00:00:00.5",
    ]
    invalid = [f"{date}:00:00:00" for date in invalid_dates] + [
        f"01MAY2025:{time}" for time in invalid_times
    ]
    invalid += [" 1MAY2025:00:00:00", "2025-05-01", "", None]
    check(spark, clock.parse_service_date, expected | dict.fromkeys(invalid))


def test_add_seconds_ignores_daylight_saving(spark, any_ansi_mode):
    start = expr("TIMESTAMP_NTZ '2025-03-09 00:00:00'")
    expected = {
        9000.0: datetime(2025, 3, 9, 2, 30),
        -0.25: datetime(2025, 3, 8, 23, 59, 59, 750000),
        1.0000006: datetime(2025, 3, 9, 0, 0, 1, 1),
        86399.9999996: datetime(2025, 3, 10),
        9e9: datetime(2310, 5, 21, 16),
    }
    out_of_range = dict.fromkeys([9e9 + 1, -1e18, math.inf, None])
    check(
        spark,
        lambda seconds: clock.add_seconds(start, seconds),
        expected | out_of_range,
        "double",
    )


def test_seconds_between_ignores_session_time_zone(spark):
    start = expr("TIMESTAMP_NTZ '2025-03-09 01:00:00'")
    expected = {
        datetime(2025, 3, 9, 2, 30): 5400,
        datetime(2025, 3, 9, 0, 59, 59, 500000): -0.5,
    }
    check(
        spark, lambda end: clock.seconds_between(start, end), expected, "timestamp_ntz"
    )


@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "America/Los_Angeles", "Asia/Tokyo"]
)
def test_time_keys_use_service_time_zone(spark, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    expected = {
        datetime(2025, 5, 2, 6, 59, 59, 999999, UTC): "20250501_235959",
        datetime(2025, 5, 2, 7, tzinfo=UTC): "20250502_000000",
        datetime(2025, 11, 2, 6, 30, tzinfo=UTC): "20251101_233000",
        datetime(2025, 11, 2, 8, 30, tzinfo=UTC): "20251102_013000",
        datetime(2025, 11, 2, 9, 30, tzinfo=UTC): "20251102_013000",
        datetime(2025, 11, 3, 7, 59, tzinfo=UTC): "20251102_235900",
    }
    check(spark, clock.second_key, expected, "timestamp")
    check(
        spark,
        clock.day_key,
        {instant: key[:8] for instant, key in expected.items()},
        "timestamp",
    )


def test_is_json_requires_a_single_complete_value(spark, any_ansi_mode):
    valid = ["{}", ' \n{"a": NaN}\t', "[]", "null", "5", '""', '{"seal": "1"}']
    invalid = [
        "",
        " ",
        "{",
        "{}{}",
        "{},{}",
        "{}]",
        "{} x",
        "{'a': 1}",
        '{"a": 01}',
        "[1,]",
        '"\t"',
    ]
    valid += ["[Infinity, -Infinity]", '["+INF", 1e+5]']
    invalid += ["[+INF]", "[-INF]", '{"a": +Infinity}']
    invalid += ['{},"1"]', "\N{BOM}{}", "// note\n{}", None]
    check(
        spark,
        json_text.is_json,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_key_count_matches_python_parser_on_fuzzed_json(spark):
    rng = random.Random(1)
    original = r'{"A": [1, -2.5e3, {"b": null}], "c\"": "x\\", "d": true, "e": "},{ é"}'
    texts = []
    for _ in range(3000):
        start = rng.randrange(len(original) + 1)
        replacement = rng.choice(["", "", original, *'{}[]",:\\ 0e'])
        texts.append(
            original[:start]
            + replacement
            + original[start + rng.choice([0, 1, 2, 99]) :]
        )

    def count_keys(text):
        try:
            value = json.loads(text)
        except ValueError:
            return None
        return len(value) if isinstance(value, dict) else None

    assert evaluate(spark, json_text.key_count, texts) == [
        count_keys(text) for text in texts
    ]


def test_key_count_is_distinct_and_case_sensitive(spark):
    expected = {'{"a":1,"A":2,"a":3,"n":{"x":1}}': 3, r'{"é":1,"\u00e9":2}': 1, "{}": 0}
    check(
        spark,
        json_text.key_count,
        expected | dict.fromkeys(["[]", "null", '"{}"', '[{"a":1}]']),
    )


def test_key_types_reports_quoted_literals_as_strings(spark):
    text = r'{"a":"1","b":1,"c":"{}","d":{},"e":[],"f":false,"g":null,"h":NaN,"i\"":"NaN","":""}'
    (entries,) = evaluate(spark, json_text.key_types, [text])
    assert [entry["json_key"] for entry in entries] == [*"abcdefgh", 'i"', ""]
    expected_types = (
        "string number string object array boolean null number string string".split()
    )
    assert [entry["json_type"] for entry in entries] == expected_types


TRICKY_TEXT = (
    st.sampled_from(["NaN", '"NaN"', "Infinity", '"s', "{}", "[1]", "\\", "s"])
    | st.text()
)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | TRICKY_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TRICKY_TEXT, children, max_size=3),
    max_leaves=6,
)


@settings(
    max_examples=25,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(elements=st.lists(JSON_VALUES, min_size=10, max_size=30), escaped=st.booleans())
def test_array_elements_preserves_values(spark, elements, escaped):
    document = json.dumps(elements, indent=2, ensure_ascii=escaped)
    (payloads,) = evaluate(spark, json_text.array_elements, [document])
    assert not any("\n" in payload or "\r" in payload for payload in payloads)
    assert json.dumps([json.loads(payload) for payload in payloads]) == json.dumps(
        elements
    )


def test_array_elements_preserves_edge_cases_among_records(spark):
    edge_cases = [
        '"{}"',
        r'"\u007b}"',
        '{"a": NaN}',
        '{"a": "NaN"}',
        r'{"a": "\u004eaN"}',
        '{"a": -1e999}',
    ]
    documents = [
        f'[{{"b": "-Infinity"}}, {element}]'
        for element in [*edge_cases, "null", "[]", '""']
    ]
    for document, payloads in zip(
        documents, evaluate(spark, json_text.array_elements, documents)
    ):
        assert json.dumps([*map(json.loads, payloads)]) == json.dumps(
            json.loads(document)
        )


def test_array_elements_preserves_long_escaped_strings(spark):
    record = {"DUMP": '\\"' * 300_000}
    ((payload,),) = evaluate(spark, json_text.array_elements, [json.dumps([record])])
    assert json.loads(payload) == record


@pytest.mark.parametrize(
    ("key", "value"),
    [("deep", '[{"a":' * 1200 + '"],"' + "}]" * 1200), ("é" * 60_000, "1.50")],
    ids=["deep value", "long key"],
)
def test_handles_json_exceeding_parser_limits(spark, key, value):
    record = f'{{"b":null,"{key}":{value},"c":"x\\" y"}}'
    document = f' [\n{record} , "s", NaN ]\n'
    malformed = [
        document[:-3],
        f"{record}{record}",
        f'{document},"a":[]',
        f"[{record},]",
        f'[{record},"\\x"]',
    ]
    assert (
        evaluate(spark, json_text.is_json, [record, document, *malformed])
        == [True] * 2 + [False] * 5
    )
    assert (
        evaluate(spark, json_text.array_length, [document, record, *malformed])
        == [3] + [None] * 6
    )
    assert evaluate(spark, json_text.array_elements, [document]) == [
        [record, '"s"', "NaN"]
    ]
    entries = [
        {"key": "b", "value": None},
        {"key": key, "value": value},
        {"key": "c", "value": 'x" y'},
    ]
    assert evaluate(spark, json_text.object_entries, [record, document]) == [
        entries,
        None,
    ]
    assert evaluate(
        spark, lambda text: json_text.object_fields(text, ["a", "c"])["c"], [record]
    ) == ['x" y']


def test_verbatim_fields_preserve_source_text(spark, any_ansi_mode):
    text_by_token = {
        "1.50": "1.50",
        "1e2": "1e2",
        "-0": "-0",
        "1e999": "1e999",
        "-Infinity": "-Infinity",
    }
    text_by_token |= {
        "NaN": None,
        '"NaN"': "NaN",
        r'"\"NaN\""': '"NaN"',
        r'"\"Infinity\""': '"Infinity"',
    }
    expected = {
        f'{{"a": 7, "b": [1], "a": {token}}}': text
        for token, text in text_by_token.items()
    }
    check(
        spark,
        lambda text: json_text.object_fields(text, ["a", "z"], verbatim=["a"])["a"],
        expected,
    )


def test_cell_ids_preserve_order_and_round_trip(spark):
    cells = [(-3, -7), (-3, 2), (0, -1), (0, 0), (227500, -612500), (227500, -612499)]
    df = frame(
        spark,
        "seq int, north int, east int",
        [(i, *cell) for i, cell in enumerate(cells)],
    )
    encoded_df = df.withColumn("id", geo.cell_id(df.north, df.east))
    decoded_df = encoded_df.withColumns(geo.decode_cell_id(encoded_df.id))
    assert values(decoded_df, "seq", by="id") == list(range(len(cells)))
    assert (
        list(zip(values(decoded_df, "cell_lat"), values(decoded_df, "cell_lon")))
        == cells
    )


def test_great_circle_distance(spark):
    def distance_from_45_north(latitude):
        return geo.great_circle_m(lit(45.0), lit(-122.0), latitude, lit(-122.0))

    one_degree_m = pytest.approx(math.radians(1) * geo.EARTH_RADIUS_M)
    check(
        spark,
        distance_from_45_north,
        {45.0: 0, 46.0: one_degree_m, None: None},
        "double",
    )
