"""Tests for the roster, service, snapshot, topic and archive sources, using real files with synthetic data."""

import base64
import gzip
import json
import time
from datetime import UTC, datetime, timedelta
from urllib.error import HTTPError
from urllib.request import urlopen

import pytest

from fleettrail import schemas
from fleettrail.operators.responses import classify_responses
from fleettrail.plans.producer import (
    FETCH_LINEAGE_SCHEMA,
    SNAPSHOT_LINEAGE_SCHEMA,
    Fetch,
    replay_snapshots,
)
from fleettrail.sources.archive import Days, read_archive
from fleettrail.sources.lines import read_lines
from fleettrail.sources.roster import read_roster, parse_roster_ids
from fleettrail.sources.service import HttpService, RecordedService
from fleettrail.sources.snapshots import (
    read_snapshot_store,
    read_snapshots,
    write_snapshot_files,
)
from fleettrail.sources.topic import FolderTopic, parse_kafka_records
from fleettrail.streaming.archiver import archive_messages
from fleettrail.streaming.state import StreamState
from tests.support import NOON_UTC, frame, physical_plan, collect_tuples, values

OUTGOING_SCHEMA = "position bigint, arrived_at timestamp, payload binary"


def roster(spark, *ids):
    return parse_roster_ids(
        frame(spark, schemas.ROSTER_LINES_SCHEMA, enumerate(ids, 1))
    )


def response(
    response_id, vehicle_id, body, fetched_at=NOON_UTC, status=200, charset=None
):
    return response_id, vehicle_id, fetched_at, status, "", charset, body


def make_recorded_service(spark, *responses):
    return RecordedService(frame(spark, schemas.RESPONSES_SCHEMA, responses))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_roster_parses_first_csv_field(spark, tmp_path, line_end):
    lines = [
        "11",
        "",
        " 15\t,x",
        "11",
        "0042",
        ",7",
        '"a,""b"" "c,d',
        ' "9"',
        '""',
        '"open, end',
    ]
    path = tmp_path / "roster.csv"
    path.write_bytes(line_end.join(lines).encode())
    expected = {
        1: "11",
        3: "15",
        4: "11",
        5: "0042",
        7: 'a,"b" c',
        8: '"9"',
        10: "open, end",
    }
    assert dict(collect_tuples(read_roster(spark, path))) == expected


def test_missing_roster_is_logged_and_returns_no_ids(spark, tmp_path, caplog):
    assert read_roster(spark, tmp_path / "absent.csv").count() == 0
    assert "roster not found" in caplog.text


def test_line_numbers_are_preserved_across_splits_and_files(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 700)
    setting("spark.sql.files.openCostInBytes", 1)
    line_counts = {"a.txt": 1000, "b.txt": 37, "c.txt": 5}
    for name, count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, count + 1))
        )
    lines = read_lines(spark, [str(tmp_path / name) for name in line_counts])
    expected = [
        (name, n, str(n))
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    ]
    assert collect_tuples(lines) == expected


def test_classifies_responses_by_outcome(spark):
    non_ascii_json = '[{"NOTE": "café"}, 2]'
    cases = [
        (None, None, b"[1]", "url_error", 0),
        (404, None, b"[1]", "http_error", 0),
        (299, "", non_ascii_json.encode(), "ok", 2),
        (200, "ISO-8859-1", non_ascii_json.encode("latin-1"), "ok", 2),
        (200, "Utf-16", non_ascii_json.encode("utf-16"), "ok", 2),
        (200, "windows-1252", non_ascii_json.encode("cp1252"), "ok", 2),
        (200, "UTF-8", non_ascii_json.encode("latin-1"), "other_error", 0),
        (200, "us-ascii", non_ascii_json.encode(), "other_error", 0),
        (200, "utf-16", b"\xff\xfe[", "other_error", 0),
        (200, "x-unknown", b"[1]", "other_error", 0),
        (200, "base64", b"WzFd", "other_error", 0),
        *[
            (200, codec, b"[1]", "other_error", 0)
            for codec in ("unicode_escape", "idna")
        ],
        (200, None, b"[+INF]", "other_error", 0),
        *[
            (200, None, body, "other_error", 0)
            for body in (None, b"", b"[1", b"[1] [2]", b"<html>")
        ],
        *[
            (200, None, body, "no_records", 0)
            for body in (b"[]", b"null", b'{"a": [1]}', b'"[1]"')
        ],
    ]
    rows = [
        response(response_id, "1", body, status=status, charset=charset)
        for response_id, (status, charset, body, *_) in enumerate(cases)
    ]
    outcomes = classify_responses(frame(spark, schemas.RESPONSES_SCHEMA, rows))
    expected = [(response_id, *case[3:]) for response_id, case in enumerate(cases)]
    assert collect_tuples(outcomes, "response_id", "outcome", "records") == expected
    assert set(collect_tuples(outcomes.filter("outcome = 'ok'"), "content")) == {
        (non_ascii_json,)
    }


def test_live_fetch_requests_each_id_once_and_tolerates_failures(spark, tmp_path):
    (tmp_path / "1").write_text('[{"a": 1}, {"a": null}]')
    (tmp_path / "cut off").write_text('[{"a": 1},')
    request_log = tmp_path / "requests.log"

    def open_url(url, timeout):
        with request_log.open("a") as log:
            print(time.time(), file=log)
        if url.endswith("refused"):
            raise HTTPError(url, 429, "Too Many Requests", None, None)
        if url.endswith("latin"):
            return urlopen("data:application/json;charset=iso-8859-1,%5B%22%E9%22%5D")
        return urlopen(url, timeout=timeout)

    service = HttpService(
        tmp_path.as_uri() + "/{}", 0.1, connections=1, open_url=open_url
    )
    fetch = Fetch.run(
        roster(spark, "1", "refused", "absent", "cut off", "1", "latin"), service
    )
    topic = FolderTopic(spark, tmp_path / "topic", FETCH_LINEAGE_SCHEMA)
    assert fetch.publish(topic) == 5
    assert collect_tuples(topic.read(), "line_no", "element_no", "payload") == [
        (1, 0, b'{"a":1}'),
        (1, 1, b'{"a":null}'),
        (5, 0, b'{"a":1}'),
        (5, 1, b'{"a":null}'),
        (6, 0, '"é"'.encode()),
    ]
    assert collect_tuples(
        fetch.failures(), "requested_id", "outcome", "http_status"
    ) == [
        ("absent", "url_error", None),
        ("cut off", "other_error", 200),
        ("refused", "http_error", 429),
    ]
    assert collect_tuples(fetch.vehicle_counts())[:2] == [
        ("1", 2, 1, 0, 4),
        ("absent", 1, 1, 1, 0),
    ]
    request_times = [float(line) for line in request_log.read_text().split()]
    assert len(request_times) == 5
    assert request_times[-1] - request_times[0] >= 0.4


def test_snapshots_are_partitioned_by_local_day_and_replayed(spark, tmp_path):
    before_midnight = datetime(2025, 5, 2, 6, 59, 59, tzinfo=UTC)
    service = make_recorded_service(
        spark,
        response(1, "7", b'[{"lost": 1}]', before_midnight),
        response(
            2, "7", b'[{"lost": 2}]', before_midnight + timedelta(milliseconds=500)
        ),
        response(
            3,
            "7",
            b'[{"extra": {"x": null}}]',
            before_midnight + timedelta(milliseconds=500),
        ),
        response(4, "7", b"null", before_midnight + timedelta(seconds=1)),
        response(5, "7", b"[1]", status=503),
        response(6, "07", b"[1]"),
    )
    store = tmp_path / "snapshots"
    for _ in range(2):
        Fetch.run(roster(spark, "7", "7"), service).save_snapshots(store)
    assert collect_tuples(read_snapshot_store(spark, store), "path", "response_id") == [
        ("breadcrumb_data_20250501/vehicle_7_20250501_235959.json", 3),
        ("breadcrumb_data_20250502/vehicle_7_20250502_000000.json", 4),
    ]
    assert (store / "fetch_day=20250501").is_dir()
    topic = FolderTopic(spark, tmp_path / "topic")
    assert replay_snapshots(read_snapshots(spark, store), topic).published == 1
    assert values(topic.read(), "payload") == [b'{"extra":{"x":null}}']


@pytest.mark.parametrize("hours", [(8, 9, 8), (9, 8)])
def test_snapshots_keep_latest_fetch_across_runs_during_dst_overlap(
    spark, tmp_path, hours
):
    store = tmp_path / "snapshots"
    for hour in hours:
        response_row = response(
            1, "7", b"[%d]" % hour, datetime(2025, 11, 2, hour, 30, tzinfo=UTC)
        )
        Fetch.run(
            roster(spark, "7"), make_recorded_service(spark, response_row), split=True
        ).save_snapshots(store)
    path = "breadcrumb_data_20251102/vehicle_7_20251102_013000.json"
    assert collect_tuples(read_snapshots(spark, store), "path", "content") == [
        (path, "[9]")
    ]


def test_exports_snapshots_as_individual_files(spark, tmp_path):
    valid_files = {
        "breadcrumb_data_20250501/vehicle_1.json": '[{"stop": "Zürich"}]\r\n',
        "breadcrumb_data_20250501/vehicle_a b%20#.json": '[{"a"',
        "breadcrumb_data_20250502/vehicle_1.json": None,
    }
    invalid_path_rows = [
        ("breadcrumb_data_20250501/vehicle_/../../../out.json", "[1]"),
        (None, "[2]"),
    ]
    snapshots = frame(
        spark,
        schemas.SNAPSHOT_FILES_SCHEMA,
        [*valid_files.items(), *invalid_path_rows] * 2,
    )
    output_dir = tmp_path / "json"
    write_snapshot_files(snapshots, output_dir)
    written_files = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert written_files == {
        output_dir / name: (content or "").encode()
        for name, content in valid_files.items()
    }
    with pytest.raises(FileExistsError):
        write_snapshot_files(snapshots, output_dir)
    write_snapshot_files(snapshots.limit(0), tmp_path / "none")
    assert not list((tmp_path / "none").iterdir())


def test_reads_and_replays_individual_snapshot_files(spark, tmp_path):
    files = {
        "20250501/vehicle_1.json": json.dumps([{"a": 1}, {"a": 2}], indent=2),
        "20250501/vehicle_2.json": '[{"a": 3}, {"a"',
        "20250501/vehicle_3.json": "[]",
        "20250501/Vehicle_4.json": "[4]",
        "20250501/vehicle_5.json.bak": "[5]",
        "20250501/old/vehicle_6.json": "[6]",
        "20250502/vehicle_1.json": "[7]",
    }
    for name, content in files.items():
        path = tmp_path / "saved" / f"breadcrumb_data_{name}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    topic = FolderTopic(spark, tmp_path / "topic", SNAPSHOT_LINEAGE_SCHEMA)
    report = replay_snapshots(
        read_snapshots(spark, tmp_path / "saved", Days(last="20250501")), topic
    )
    assert report.published == 2
    assert collect_tuples(report.malformed) == [
        ("breadcrumb_data_20250501/vehicle_2.json",)
    ]
    assert values(topic.read(), "payload") == [b'{"a":1}', b'{"a":2}']
    assert read_snapshots(spark, tmp_path / "saved").count() == 4
    assert read_snapshots(spark, tmp_path / "absent").count() == 0


def test_topic_preserves_message_order_across_publishes(spark, tmp_path):
    topic = FolderTopic(spark, tmp_path / "topic")
    for rows in ([(9, "b"), (4, "a")], [], [(-3, "c"), (0, "d")]):
        topic.publish(frame(spark, "position bigint, payload string", rows))
    assert values(topic.read(), "payload") == [b"a", b"b", b"c", b"d"]
    assert topic.read().filter("arrived_at IS NULL").count() == 0


def test_parses_kafka_records_into_messages(spark):
    rows = [(0, 5, NOON_UTC, b"a"), (1, 5, NOON_UTC, None), (0, 6, NOON_UTC, b"b")]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    messages = parse_kafka_records(frame(spark, schema, rows))
    assert messages.dtypes == frame(spark, schemas.MESSAGES_SCHEMA, []).dtypes
    assert values(messages, "payload") == [b"a", b"", b"b"]


def test_archives_payloads_exactly_once_across_restarts(spark, tmp_path):
    before_midnight = datetime(2025, 5, 2, 6, 59, 59, tzinfo=UTC)
    midnight = before_midnight + timedelta(seconds=1)
    binary_payload = bytes(range(256))
    topic = FolderTopic(spark, tmp_path / "topic")
    archive = tmp_path / "archive"
    batches = [
        [
            (1, before_midnight, '{"é":\r\n [1,\n2], "n": null}'.encode()),
            (2, before_midnight, b""),
        ],
        [(1, midnight, binary_payload)],
        [],
    ]
    for rows in batches:
        topic.publish(frame(spark, OUTGOING_SCHEMA, rows))
        archive_messages(
            topic.stream(), archive, StreamState(spark, tmp_path / "s")
        ).awaitTermination()
    first, second = collect_tuples(
        read_archive(spark, archive), "seq", "arrival_day", "line"
    )
    assert (*first[:2], json.loads(first[2])) == (
        1,
        "20250501",
        {"é": [1, 2], "n": None},
    )
    assert second[:2] == (3, "20250502")
    assert (
        base64.b64decode(json.loads(second[2]).removeprefix("base64:"))
        == binary_payload
    )
    stored_records = [
        json.loads(path.read_bytes())
        for path in sorted(archive.glob("arrival_day=*/part-*"))
    ]
    assert [record["seq"] for record in stored_records] == [1, 3]
    filtered_df = read_archive(spark, archive, Days(first="20250502"))
    assert values(filtered_df, "seq") == [3]
    assert "PartitionFilters: [isnotnull(arrival_day" in physical_plan(filtered_df)


def test_reads_daily_archive_files(spark, tmp_path):
    (tmp_path / "raw_20250501.json").write_text('{"a": 1}\n\n {"a"\n')
    (tmp_path / "raw_20250502.json.gz").write_bytes(gzip.compress(b"{}\n"))
    (tmp_path / "notes.txt").write_text("no archive")
    assert collect_tuples(
        read_archive(spark, tmp_path), "arrival_day", "seq", "line"
    ) == [
        ("20250501", 1, '{"a": 1}'),
        ("20250501", 2, ""),
        ("20250501", 3, ' {"a"'),
        ("20250502", 1, "{}"),
    ]
    assert read_archive(spark, tmp_path, Days("20250502", "20250502")).count() == 1
    assert read_archive(spark, tmp_path, Days("20250601")).count() == 0
    assert read_archive(spark, tmp_path / "raw_20250501.json").count() == 3
    with pytest.raises(FileNotFoundError):
        read_archive(spark, tmp_path / "absent")
    with pytest.raises(ValueError, match="YYYYMMDD"):
        Days("2025-05-01")
