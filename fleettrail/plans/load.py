"""Jobs that validate readings and append the valid ones to the fact table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from fleettrail.operators.frames import spread
from fleettrail.operators.readings import decode_lines
from fleettrail.operators.rules import STANDARD_RULES, RuleSet
from fleettrail.operators.validate import validate_readings, validation_counts
from fleettrail.runtime.scratch import materialize
from fleettrail.schemas import TYPED_FIELDS
from fleettrail.sinks.tables import AppendTable, Target

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = (
    "seq bigint, file_name string, line string, corrupt boolean, violations string, "
    "arrival_day string"
)


class CorruptRecordError(ValueError):
    """Raised when an archive line is not a JSON object and ``fail_on_corrupt`` is set."""


@dataclass(frozen=True)
class LoadReport:
    """Record counts for a load. ``read`` equals ``rejected`` plus ``loaded``."""

    read: int = 0
    rejected: int = 0
    loaded: int = 0


def quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of rejected records with their raw text and violations, partitioned by arrival day."""
    return AppendTable(spark, path, QUARANTINE_SCHEMA, split_by=["arrival_day"])


def load_readings(
    readings: DataFrame,
    target: Target,
    rules: RuleSet = STANDARD_RULES,
    label: str | None = None,
) -> LoadReport:
    """Validate typed readings as one batch and append the valid rows.

    Existing target rows are not used for speed calculation or duplicate detection. Pass a ``label``
    to make the load idempotent.
    """
    return append_valid_rows(validate_readings(readings, rules), target, label)


def backfill(
    lines: DataFrame,
    target: Target,
    rules: RuleSet = STANDARD_RULES,
    quarantine: Target | None = None,
    fail_on_corrupt: bool = False,
    label: str | None = None,
) -> LoadReport:
    """Validate all archive days at once, each as a separate batch, and append the valid rows.

    Rejected records are written to ``quarantine``, if given. That table can itself be read as an
    archive, to reprocess them with different rules.
    """
    validated = validate_archive(lines, rules, fail_on_corrupt)
    if quarantine is not None:
        validated = materialize(validated)
        # Join the raw text back to the rejected rows only, to keep it out of the validation shuffles.
        rejected = validated.filter("NOT kept").select(
            "file_name", "seq", "corrupt", rules.violations().alias("violations")
        )
        raw_lines = lines.select("file_name", "seq", "line", "arrival_day").hint(
            "merge"
        )
        quarantine.append(raw_lines.join(rejected, ["file_name", "seq"]), label)
    return append_valid_rows(validated, target, label)


def validate_archive(
    lines: DataFrame, rules: RuleSet = STANDARD_RULES, fail_on_corrupt: bool = False
) -> DataFrame:
    """Decode archive lines once and validate each file as a separate batch."""
    decoded = decode_lines(spread(lines, "seq"))
    records = materialize(decoded.select("seq", "file_name", "corrupt", *TYPED_FIELDS))
    if fail_on_corrupt:
        first_corrupt = (
            records.filter("corrupt").agg(F.min(struct("file_name", "seq"))).first()[0]
        )
        if first_corrupt:
            raise CorruptRecordError(
                f"{first_corrupt.file_name}: line {first_corrupt.seq} is not a JSON object"
            )
    return validate_readings(records, rules, batch=["file_name"])


def append_valid_rows(
    validated: DataFrame, target: Target, label: str | None = None
) -> LoadReport:
    """Append the valid rows, collecting counts in the same pass. No-op if ``label`` is already committed."""
    if target.has(label):
        log.info("%s was loaded before", label)
        return LoadReport()
    counts = Observation()
    target.append(validated.observe(counts, *validation_counts()).filter("kept"), label)
    report = LoadReport(**counts.get)
    log.info("%s", report)
    return report
