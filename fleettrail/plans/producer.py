"""Jobs that publish readings to the topic from the service, from snapshots or from a table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from fleettrail.functions.clock import SERVICE_ZONE, day_key
from fleettrail.functions.json_text import array_elements, is_json
from fleettrail.operators.frames import top_n_per_group, spread
from fleettrail.operators.ordered_groups import OrderedGroups, Running
from fleettrail.operators.readings import encode_readings
from fleettrail.operators.responses import (
    FAILURES,
    OK,
    OUTCOMES,
    classify_responses,
    publish_counts,
)
from fleettrail.operators.skew import max_group_rows
from fleettrail.runtime.scratch import materialize_table
from fleettrail.sources.service import VehicleService
from fleettrail.sources.snapshots import snapshot_path, write_snapshots
from fleettrail.sources.topic import Topic

log = logging.getLogger(__name__)

# Message lineage attributes. A folder topic persists them if it declares them.
FETCH_LINEAGE_SCHEMA = (
    "line_no bigint, response_id bigint, element_no int, requested_id string"
)
SNAPSHOT_LINEAGE_SCHEMA = "path string, element_no int, fetch_day string"

_RECORDS_PER_TASK = 500_000


@dataclass(frozen=True)
class Fetch:
    """The materialized ``outcomes`` of one pass over the roster, and their ``totals`` by outcome type."""

    roster: DataFrame
    outcomes: DataFrame
    totals: dict[str, int]

    @classmethod
    def run(
        cls, roster: DataFrame, service: VehicleService, split: bool = False
    ) -> "Fetch":
        """Request each vehicle once. A failure is recorded and does not affect other vehicles.

        With ``split``, a response's records are stored instead of its raw body, ready to be published.
        """
        responses = classify_responses(service.fetch(roster), split)
        counts = Observation()
        if split:
            responses = responses.withColumn(
                "content", when(col("outcome") != OK, col("content"))
            )
        outcome_counts = [
            count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
        ]
        outcomes = materialize_table(responses.observe(counts, *outcome_counts))
        fetch = cls(
            roster,
            outcomes,
            {outcome: count for outcome, count in counts.get.items() if count},
        )
        log.log(
            logging.WARNING if fetch.failed else logging.INFO,
            "responses: %s",
            fetch.totals,
        )
        return fetch

    @property
    def failed(self) -> int:
        """The number of failed requests."""
        return sum(self.totals.get(outcome, 0) for outcome in FAILURES)

    def failures(self) -> DataFrame:
        """Return the failed requests with their outcome, HTTP status and reason."""
        failed = self.outcomes.filter(col("outcome").isin(*FAILURES))
        return failed.select(
            "requested_id", "response_id", "outcome", "http_status", "reason"
        )

    def vehicle_counts(self) -> DataFrame:
        """Return request, failure and message counts per roster vehicle."""
        return publish_counts(self.roster, self.outcomes)

    def publish(self, topic: Topic) -> int:
        """Publish each record once per roster line of its vehicle, and return the message count."""
        responses = self.outcomes.filter(col("outcome") == OK).withColumnRenamed(
            "fetched_at", "arrived_at"
        )
        if "elements" not in responses.columns:
            responses = responses.withColumn("elements", array_elements(col("content")))
        manifest = responses.select(
            "arrived_at", "response_id", "requested_id", "records"
        )
        order_by = ["arrived_at", "response_id", "line_no"]
        documents = responses.select("response_id", "elements")
        return _publish_records(
            documents, manifest.join(self.roster, "requested_id"), order_by, topic
        )

    def save_snapshots(self, path: str, zone: str = SERVICE_ZONE) -> None:
        """Save successful responses as snapshots, keeping the latest response for each path."""
        fetched_at = col("fetched_at")
        responses = (
            self.outcomes.filter(~col("outcome").isin(*FAILURES))
            .withColumn("path", snapshot_path(col("requested_id"), fetched_at, zone))
            .withColumn("fetch_day", day_key(fetched_at, zone))
        )
        if "elements" in responses.columns:
            json_array = concat(lit("["), array_join("elements", ","), lit("]"))
            responses = responses.withColumn("content", coalesce("content", json_array))
        write_snapshots(
            top_n_per_group(
                responses, ["path"], [fetched_at.desc(), desc("response_id")]
            ),
            path,
        )


@dataclass(frozen=True)
class ReplayReport:
    """The number of messages published, and the paths of the files that are not valid JSON."""

    published: int
    malformed: DataFrame


def replay_snapshots(snapshots: DataFrame, topic: Topic) -> ReplayReport:
    """Publish the records of saved snapshots in path order, skipping malformed files."""
    parsed = spread(snapshots, "path").withColumn(
        "elements", array_elements(col("content"))
    )
    annotated = parsed.withColumns(
        {
            "records": array_size("elements"),
            "intact": isnotnull("elements") | is_json(col("content")),
        }
    )
    counts = Observation()
    files = materialize_table(
        annotated.drop("content").observe(counts, count_if(~col("intact")).alias("n"))
    )
    if skipped := counts.get["n"]:
        log.warning("skipping %d malformed snapshots", skipped)
    manifest = files.filter("records > 0").drop("elements", "intact")
    published = _publish_records(
        files.select("path", "elements"), manifest, ["path"], topic
    )
    return ReplayReport(published, files.filter("NOT intact").select("path"))


def republish_readings(raw_readings: DataFrame, topic: Topic) -> None:
    """Publish each row of a raw readings table as a message, in arrival order."""
    topic.publish(
        encode_readings(raw_readings).select(col("seq").alias("position"), "payload")
    )


def _publish_records(
    documents: DataFrame, manifest: DataFrame, order_by: list[str], topic: Topic
) -> int:
    """Publish each document's ``elements`` once per matching ``manifest`` row; return the message count.

    Message positions come from a running sum of the manifest's ``records`` counts, so the exploded
    records can be split into equal-sized partitions without being sorted or materialized first.
    """
    manifest = manifest.withColumn("run", lit(0))
    row_count, published = manifest.agg(
        F.count("*"), zeroifnull(F.sum("records"))
    ).first()
    global_group = OrderedGroups(["run"], order_by)
    if row_count > max_group_rows(manifest.sparkSession):
        global_group = global_group.fitted_to(manifest)
    with_offsets = documents.join(
        global_group.with_running(manifest, end=Running.sum(col("records"))),
        documents.columns[0],
    )
    messages = (
        with_offsets.select(
            *manifest.columns,
            "end",
            posexplode("elements").alias("element_no", "payload"),
        )
        .withColumn("position", col("end") - col("records") + col("element_no"))
        .drop("run", "end", "records")
    )
    num_partitions = max(
        manifest.sparkSession.sparkContext.defaultParallelism,
        published // _RECORDS_PER_TASK,
    )
    partition_id = expr(f"position div {published // num_partitions + 1}").cast("int")
    topic.publish(
        messages.repartitionById(num_partitions, partition_id).sortWithinPartitions(
            "position"
        )
    )
    log.info("published %d messages", published)
    return published
