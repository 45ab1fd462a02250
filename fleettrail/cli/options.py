"""Shared CLI options and helpers that build sources and sinks from parsed arguments."""

import json
import uuid
from argparse import ArgumentTypeError, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from fleettrail.functions.clock import SERVICE_ZONE
from fleettrail.operators.readings import cast_readings
from fleettrail.operators.rules import STANDARD_RULES, RuleSet
from fleettrail.runtime.files import Folder
from fleettrail.schemas import FACTS_SCHEMA, RAW_READINGS_SCHEMA, RESPONSES_SCHEMA
from fleettrail.sinks.database import DatabaseTable
from fleettrail.sinks.tables import AppendTable, Target
from fleettrail.sources.archive import Days
from fleettrail.sources.service import HttpService, RecordedService, VehicleService
from fleettrail.sources.topic import FolderTopic, KafkaTopic, Topic


class Option:
    """Arguments for a single ``add_argument`` call."""

    def __init__(self, flag: str, description: str, **kwargs):
        self.flag = flag
        self.settings = {"help": description, **kwargs}


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler's name and docstring."""

    run: Callable[[SparkSession, Namespace], dict | None]
    options: tuple[Option, ...]
    epilog: str | None = None

    def add_to(self, subcommands) -> None:
        """Register this command with the object returned by ``add_subparsers``."""
        name = self.run.__name__.replace("_", "-")
        summary = self.run.__doc__
        parser = subcommands.add_parser(
            name, help=summary, description=summary, epilog=self.epilog
        )
        parser.formatter_class = RawDescriptionHelpFormatter
        for option in self.options:
            parser.add_argument(option.flag, **option.settings)
        parser.set_defaults(run=self.run)


def required(flag: str, description: str, **kwargs) -> Option:
    """Create a required option."""
    return Option(flag, description, required=True, **kwargs)


def json_file(path: str) -> dict:
    """Load settings from a local JSON file."""
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as exc:
        raise ArgumentTypeError(str(exc)) from exc


def rules_file(path: str) -> RuleSet:
    """Load validation rules from a local JSON config file."""
    try:
        return RuleSet.from_config(json_file(path))
    except (TypeError, ValueError) as exc:
        raise ArgumentTypeError(str(exc)) from exc


def day(text: str) -> str:
    """Normalise an ISO date, with or without hyphens, to ``YYYYMMDD``."""
    return f"{date.fromisoformat(text):%Y%m%d}"


def service_address(text: str) -> str:
    """Validate a service URL template. Paths to recorded responses pass through unchanged."""
    if urlsplit(text).scheme in ("http", "https") and "{}" not in text:
        raise ArgumentTypeError("the URL needs {} where the vehicle ID goes")
    return text


ARCHIVE = required("--archive", "folder of the raw archive")
HISTORY = required("--history", "folder of the fact table")
OUTPUT = required("--output", "new folder to write")
READINGS = required("--readings", "Parquet table of raw readings")
ROSTER = required(
    "--roster", "headerless CSV file with a vehicle ID in the first field"
)
SNAPSHOTS = required("--snapshots", "folder of the snapshots")
STATE = required(
    "--state", "shared folder for the job's progress; keep it between runs"
)
TABLE = required("--target", "folder of the table to keep up to date")
REPORTS = Option(
    "--reports", "new folder for the detailed reports (one in Spark's warehouse folder)"
)
RULES = Option(
    "--rules",
    "JSON file with other bounds or added rules",
    type=rules_file,
    default=STANDARD_RULES,
)
ZONE = Option(
    "--zone", "time zone of the local days (%(default)s)", default=SERVICE_ZONE
)
DAYS = (
    Option("--first-day", "as YYYYMMDD", type=day),
    Option("--last-day", "as YYYYMMDD", type=day),
)
SERVICE = (
    required(
        "--service",
        "URL with {} for the vehicle ID, or table of responses",
        type=service_address,
    ),
    Option("--pause", "seconds after each request (0.5)", type=float, default=0.5),
    Option("--connections", "requests made at once (4)", type=int, default=4),
)
TOPIC = (
    required("--topic", "folder, or kafka://HOST:PORT/NAME"),
    Option(
        "--kafka-options",
        "JSON file with Spark's Kafka options",
        type=json_file,
        default={},
    ),
)
TARGET = (
    required("--target", "folder of the fact table, or jdbc: URL of its database"),
    Option("--table", "name of the database table (%(default)s)", default="breadcrumb"),
    Option(
        "--jdbc-options",
        "JSON file with Spark's JDBC options, such as user",
        type=json_file,
    ),
)
LABEL = Option("--label", "name for this load; a load of the same name is not repeated")


def days(args: Namespace) -> Days:
    """Build the date range from the ``DAYS`` options."""
    return Days(args.first_day, args.last_day)


def service(spark: SparkSession, args: Namespace) -> VehicleService:
    """Build an HTTP or recorded vehicle service from the ``SERVICE`` options."""
    if "{}" in args.service:
        return HttpService(args.service, args.pause, args.connections)
    return RecordedService(parquet(spark, args.service, RESPONSES_SCHEMA))


def topic(spark: SparkSession, args: Namespace) -> Topic:
    """Build a file-based or Kafka topic from the ``TOPIC`` options."""
    url = urlsplit(args.topic)
    if url.scheme == "kafka":
        return KafkaTopic(spark, url.netloc, url.path.lstrip("/"), args.kafka_options)
    return FolderTopic(
        spark, args.topic, files_per_portion=getattr(args, "files_per_portion", None)
    )


def target(spark: SparkSession, args: Namespace) -> Target:
    """Build a file-based or JDBC sink from the ``TARGET`` options."""
    if args.target.startswith("jdbc:"):
        return DatabaseTable(spark, args.target, args.table, args.jdbc_options)
    return AppendTable(spark, args.target, FACTS_SCHEMA)


def readings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read raw readings from the ``READINGS`` path and cast them to typed columns."""
    return cast_readings(parquet(spark, args.readings, RAW_READINGS_SCHEMA))


def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the fact table from the ``HISTORY`` path."""
    return parquet(spark, args.history, FACTS_SCHEMA)


def parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file, or recursively read all Parquet files in a folder."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


class ReportWriter:
    """Writes detailed reports to the ``REPORTS`` folder.

    Instantiate it before running the job, so that a non-empty folder fails the run before any
    messages are published.
    """

    def __init__(self, spark: SparkSession, args: Namespace):
        run_id = f"{args.run.__name__}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self._folder = Folder(
            spark,
            args.reports
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/reports/{run_id}",
        )
        if self._folder.names():
            raise FileExistsError(f"the reports folder is not empty: {self._folder}")

    def deliver(self, **reports: DataFrame) -> None:
        """Write each report in full as CSV and print its output path."""
        for name, report in reports.items():
            report.write.csv(f"{self._folder}/{name}", header=True)
            print(f"{name}: {self._folder}/{name}")
