"""The message topic between producers and consumers, backed by a shared directory or Kafka.

Producers publish rows with a ``payload`` string, a unique ``position`` that orders them, and an
optional ``arrived_at``. Consumers receive a stream of ``MESSAGES_SCHEMA`` rows.
"""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, shiftleft

from fleettrail.schemas import MESSAGES_SCHEMA
from fleettrail.sinks.tables import AppendTable
from fleettrail.sources.dataset import stream_parquet

_KAFKA_PARTITION_BITS = 16


class Topic(Protocol):
    """An ordered, append-only sequence of binary messages."""

    @property
    def delivers_at_once(self) -> bool:
        """Whether a stream receives its entire backlog in a single micro-batch."""

    def publish(self, messages: DataFrame) -> None:
        """Append one UTF-8 message per row."""

    def stream(self) -> DataFrame:
        """Return a stream of all existing and future messages."""


class FolderTopic:
    """A topic backed by Parquet files, for clusters without a broker and for captured topics.

    ``attributes`` is a DDL string of extra columns stored with each message, similar to headers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        attributes: str = "",
        files_per_portion: int | None = None,
    ):
        self._table = AppendTable(
            spark, path, ", ".join(filter(None, [MESSAGES_SCHEMA, attributes]))
        )
        self._files_per_portion = files_per_portion

    @property
    def delivers_at_once(self) -> bool:
        """Whether a stream receives its entire backlog in a single micro-batch."""
        return not self._files_per_portion

    def publish(self, messages: DataFrame) -> None:
        """Atomically append the messages, continuing from the last sequence number."""
        seq = col("position")
        if (last_seq := self._last_seq()) is not None:
            seq = seq - lit(messages.agg(F.min("position")).first()[0]) + (last_seq + 1)
        columns = {
            "seq": seq,
            "message_id": seq,
            "payload": col("payload").cast("binary"),
        }
        if "arrived_at" not in messages.columns:
            columns["arrived_at"] = current_timestamp()
        self._table.append(messages.withColumns(columns))

    def stream(self) -> DataFrame:
        """Return a stream of all existing and future messages."""
        table = self._table
        return stream_parquet(
            table.spark, str(table.folder), MESSAGES_SCHEMA, self._files_per_portion
        )

    def read(self) -> DataFrame:
        """Return the messages published so far, with their attributes."""
        return self._table.read()

    def _last_seq(self) -> int | None:
        table = self._table
        if not table.folder.exists():
            return None
        max_seq = table.read_commits(table.labels()[-1:]).agg(F.max("seq")).first()[0]
        return (
            max_seq
            if max_seq is not None
            else table.read().agg(F.max("seq")).first()[0]
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector."""

    spark: SparkSession
    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    @property
    def delivers_at_once(self) -> bool:
        """Whether a stream receives its entire backlog in a single micro-batch."""
        return "maxoffsetspertrigger" not in map(str.lower, self.options)

    def publish(self, messages: DataFrame) -> None:
        """Send one message per row. The broker determines ordering and arrival time."""
        writer = messages.select(col("payload").alias("value")).write.format("kafka")
        writer.options(**self._settings(topic=self.name)).save()

    def stream(self) -> DataFrame:
        """Return a stream of all retained and future messages."""
        options = self._settings(subscribe=self.name, startingOffsets="earliest")
        return parse_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def _settings(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``MESSAGES_SCHEMA``. ``seq`` is unique, and ordered within each partition."""
    seq = shiftleft("offset", _KAFKA_PARTITION_BITS) + col("partition")
    return records.select(
        seq.alias("seq"),
        seq.alias("message_id"),
        col("timestamp").alias("arrived_at"),
        coalesce("value", lit(b"")).alias("payload"),
    )
