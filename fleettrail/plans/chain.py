"""End-to-end pipeline from the vehicle roster to the fact table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleettrail.functions.clock import SERVICE_ZONE, day_key
from fleettrail.operators.rules import STANDARD_RULES, RuleSet
from fleettrail.plans.load import backfill
from fleettrail.plans.producer import Fetch
from fleettrail.sinks.tables import Target
from fleettrail.sources.archive import Days, read_archive
from fleettrail.sources.topic import FolderTopic
from fleettrail.streaming.archiver import archive_messages
from fleettrail.streaming.state import StreamState

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineReport:
    """Counts for each pipeline stage. They reconcile unless the run is recovering from a failed one."""

    responses: int
    failed: int
    published: int
    archived: int
    rejected: int
    loaded: int


def run_pipeline(
    fetch: Fetch,
    topic: FolderTopic,
    archive_path: str,
    target: Target,
    state_path: str,
    rules: RuleSet = STANDARD_RULES,
    zone: str = SERVICE_ZONE,
) -> PipelineReport:
    """Publish and archive the fetched records, then load the new messages as one batch per arrival day.

    Each message is loaded exactly once: the next run picks up anything an interrupted run published.
    """
    spark = fetch.roster.sparkSession
    published = fetch.publish(topic)
    archive_state = StreamState(spark, f"{state_path}/archive")
    archive_messages(
        topic.stream(), archive_path, archive_state, zone
    ).awaitTermination()
    load_reports = []

    def load_from_archive(micro_batch: DataFrame, label: str) -> None:
        first_seq, last_seq, *day_bounds = micro_batch.agg(
            F.min("seq"), F.max("seq"), F.min("arrival_day"), F.max("arrival_day")
        ).first()
        lines = read_archive(spark, archive_path, Days(*day_bounds))
        new_lines = lines.filter(col("seq").between(first_seq, last_seq))
        load_reports.append(backfill(new_lines, target, rules, label=label))

    arrivals = topic.stream().select(
        "seq", day_key(col("arrived_at"), zone).alias("arrival_day")
    )
    load_state = StreamState(spark, f"{state_path}/load")
    load_state.for_each_portion(arrivals, load_from_archive).awaitTermination()

    report = PipelineReport(
        responses=sum(fetch.totals.values()),
        failed=fetch.failed,
        published=published,
        archived=sum(load.read for load in load_reports),
        rejected=sum(load.rejected for load in load_reports),
        loaded=sum(load.loaded for load in load_reports),
    )
    log.info("%s", report)
    return report
