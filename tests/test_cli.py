"""Test each CLI subcommand end to end with file-based inputs and outputs."""

import json

import pytest

from fleettrail.cli import main
from fleettrail.sources.dataset import table_path
from tests.support import at, make_reading, record_json, collect_tuples


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a subcommand with keyword options and returns its JSON report, if any."""

    def run_command(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*args, *flags])
        last_line = capsys.readouterr().out.strip().rpartition("\n")[2]
        return json.loads(last_line) if last_line.startswith("{") else None

    return run_command


@pytest.fixture
def fleet(tmp_path):
    """Return CLI options for a synthetic roster and a file-backed stub service."""
    rows = [make_reading(0, 0), make_reading(0, 5, 50), make_reading(0, 10, 225)]
    (tmp_path / "1.json").write_text(f"[{','.join(map(record_json, rows))}]")
    (tmp_path / "roster.csv").write_text("1\n2\n")
    return {
        "roster": tmp_path / "roster.csv",
        "service": tmp_path.as_uri() + "/{}.json",
        "pause": 0,
    }


@pytest.fixture
def table(data_root):
    return lambda name: table_path(data_root / "sf0.001", name)


def test_publish_subscribe_and_backfill(spark, run, fleet, tmp_path):
    topic = tmp_path / "topic"
    archive = tmp_path / "archive"
    report = run("publish", **fleet, topic=topic, reports=tmp_path / "reports")
    assert report == {"responses": {"ok": 1, "url_error": 1}, "published": 3}
    failures_df = spark.read.csv(str(tmp_path / "reports" / "failures"), header=True)
    assert collect_tuples(failures_df, "requested_id") == [("2",)]

    subscribe_options = {
        "topic": topic,
        "archive": archive,
        "target": tmp_path / "live",
        "state": tmp_path / "s",
    }
    assert run("subscribe", **subscribe_options, batch_size=2)["loaded"] == 3
    assert run("subscribe", **subscribe_options)["received"] == 0
    loaded_rows = collect_tuples(
        spark.read.parquet(str(tmp_path / "live")), "tstamp", "speed"
    )
    assert loaded_rows == [(at(0), 10), (at(5), 10), (at(10), None)]

    rules_path = tmp_path / "rules.json"
    rules_path.write_text('{"bounds": {"max_speed": 30}}')
    report = run(
        "backfill", archive=archive, target=tmp_path / "again", rules=rules_path
    )
    assert report == {"read": 3, "rejected": 1, "loaded": 2}


def test_existing_reports_folder_fails_job_before_publishing(run, fleet, tmp_path):
    with pytest.raises(FileExistsError):
        run("publish", **fleet, topic=tmp_path / "topic", reports=tmp_path)
    assert not (tmp_path / "topic").exists()


def test_missing_topic_is_logged(run, tmp_path, caplog):
    run("archive", **{name: tmp_path / name for name in ("topic", "archive", "state")})
    assert "nothing to read" in caplog.text


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("backfill --rules=absent.json", "No such file"),
        ("backfill --first-day=20251301", "invalid day"),
        ("publish --service=https://vehicles.example/readings", "needs {}"),
    ],
)
def test_invalid_arguments_print_usage_error(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert complaint in capsys.readouterr().err


def test_snapshot_and_replay(run, fleet, tmp_path):
    snapshots = tmp_path / "snapshots"
    topic = tmp_path / "topic"
    run("snapshot", **fleet, snapshots=snapshots)
    assert run("replay", snapshots=snapshots, topic=topic, last_day="20000101") == {
        "published": 0
    }
    assert run("replay", snapshots=snapshots, topic=topic) == {"published": 3}
    run("export-snapshots", snapshots=snapshots, output=tmp_path / "json")
    assert run("replay", snapshots=tmp_path / "json", topic=topic) == {"published": 3}


def test_chain(run, fleet, tmp_path):
    report = run(
        "chain",
        **fleet,
        **{name: tmp_path / name for name in ("topic", "archive", "target", "state")},
    )
    assert (report["failed"], report["archived"], report["loaded"]) == (1, 3, 3)


@pytest.mark.parametrize(
    ("command", "folders"),
    [("publish", "topic"), ("chain", "topic archive target state")],
)
def test_all_failed_vehicles_are_reported_by_default(
    spark, capsys, fleet, tmp_path, command, folders
):
    fleet["roster"].write_text(
        "".join(f"{vehicle_id}\n" for vehicle_id in range(100, 300))
    )
    options = fleet | {name: tmp_path / name for name in folders.split()}
    main([command, *(f"--{name}={value}" for name, value in options.items())])
    report_paths = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    failures_df = spark.read.csv(report_paths["failures"], header=True)
    assert collect_tuples(failures_df, "requested_id") == [
        (str(vehicle_id),) for vehicle_id in range(100, 300)
    ]


@pytest.mark.parametrize(
    ("command", "source", "outputs"),
    [
        ("republish", "readings", "topic"),
        ("clean", "readings", "output"),
        ("load", "readings", "target"),
        ("merge-facts", "archive", "target untimed"),
        ("merge-trips", "archive", "target"),
        ("refresh", "readings", "target state changes"),
        ("convert-archive", "archive", "output"),
        ("compact", "history", "output untimed"),
        ("export-csv", "history", "output"),
        ("export-records", "archive", "output"),
        ("export-tracks", "history", "output"),
        ("archive --files-per-portion=1", "topic", "archive state"),
        ("clean-stream", "topic", "target state"),
        ("drop-redeliveries", "topic", "target state"),
        ("monitor-rules", "topic", "target state"),
        ("track-positions", "topic", "target state"),
        ("track-sessions", "readings", "target state"),
        ("flag-stragglers", "readings", "target state"),
        ("count-activity", "readings", "target state"),
        ("forecast-speed --test-from=2025-10-22", "history", "output model"),
        ("forecast-remaining --test-from=2025-10-22", "history", "output model"),
        ("cluster-congestion", "history", "output model"),
        ("rank-units", "readings", "output model"),
        ("map-streets", "history", "output model"),
        ("sketch-trips", "history", "output model"),
    ],
)
def test_job_writes_rows(spark, run, table, tmp_path, command, source, outputs):
    table_names = {
        "archive": "archive_lines",
        "history": "breadcrumb_history",
        "topic": "topic_messages",
    }
    folders = {name: tmp_path / name for name in outputs.split()}
    run(*command.split(), **{source: table(table_names.get(source, source))}, **folders)
    files = [str(path) for path in (tmp_path / outputs.split()[0]).rglob("part-*")]
    reader = spark.read.format("parquet" if files[0].endswith("parquet") else "text")
    assert reader.load(files).count() > 0


def test_read_table_returns_only_latest_version_per_key(spark, run, table, tmp_path):
    for _ in range(2):
        run("merge-trips", archive=table("archive_lines"), target=tmp_path / "trips")
    run(
        "read-table",
        "merge-trips",
        target=tmp_path / "trips",
        output=tmp_path / "current",
    )
    current_df, stored_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("current", "trips")
    )
    assert collect_tuples(current_df, "trip_id", "vehicle_id") == sorted(
        set(collect_tuples(stored_df, "trip_id", "vehicle_id"))
    )
    # Each run stores one version of a trip for every file that contributes to it.
    assert stored_df.count() == 2 * current_df.selectExpr("explode(shares)").count() > 0


def test_query(spark, run, data_root, tmp_path):
    run(
        "query",
        "validation_report",
        data=data_root / "sf0.001",
        output=tmp_path / "report",
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 11
    with pytest.raises(SystemExit):
        run("query", "unknown", data=tmp_path)
