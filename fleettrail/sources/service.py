"""Clients for the vehicle service, which returns a JSON array of readings for a vehicle ID."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleettrail.operators.frames import spread
from fleettrail.runtime.scratch import materialize_table
from fleettrail.schemas import RESPONSES_SCHEMA


class VehicleService(Protocol):
    """Interface for fetching responses for the vehicles in a roster."""

    def fetch(self, roster: DataFrame) -> DataFrame:
        """Return ``RESPONSES_SCHEMA`` rows for the roster's distinct IDs, including failed requests."""


@dataclass(frozen=True)
class RecordedService:
    """A service that replays recorded responses, returning every row recorded for each ID."""

    responses: DataFrame

    def fetch(self, roster: DataFrame) -> DataFrame:
        """Return the recorded responses whose ``requested_id`` is in the roster."""
        roster_ids = roster.select("requested_id").distinct()
        return spread(self.responses, "response_id").join(
            roster_ids, "requested_id", "left_semi"
        )


@dataclass(frozen=True)
class HttpService:
    """An HTTP client that runs on the executors. ``{}`` in the template is the vehicle ID placeholder.

    At most ``connections`` requests run concurrently, each followed by a ``pause_seconds`` delay.
    ``open_url`` can be replaced to add authentication or a proxy.
    """

    url_template: str
    pause_seconds: float = 0.5
    connections: int = 4
    timeout_seconds: float = 60
    open_url: Callable = urlopen

    def fetch(self, roster: DataFrame) -> DataFrame:
        """Request each ID once. Responses are materialized so later actions do not repeat requests."""
        schema = StructType.fromDDL(RESPONSES_SCHEMA)
        requests = roster.groupBy("requested_id").agg(
            F.min("line_no").alias("response_id")
        )
        responses = requests.repartition(self.connections, "response_id").mapInArrow(
            self._requester(to_arrow_schema(schema)), schema
        )
        return spread(materialize_table(responses), "response_id")

    def _requester(self, schema: pa.Schema) -> Callable:
        template = self.url_template
        pause_seconds = self.pause_seconds
        open_url = self.open_url
        timeout = self.timeout_seconds

        def fetch_vehicle(vehicle_id: str) -> dict:
            metadata = {}
            try:
                with open_url(
                    template.format(quote(vehicle_id, safe="")), timeout=timeout
                ) as response:
                    metadata["http_status"] = response.status or 200
                    metadata["charset"] = response.headers.get_content_charset()
                    return {**metadata, "reason": "OK", "body": response.read()}
            except HTTPError as http_error:
                return {
                    "http_status": http_error.code,
                    "reason": str(http_error.reason),
                }
            except (OSError, HTTPException) as error:
                return {**metadata, "reason": str(getattr(error, "reason", error))}

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    row.update(
                        fetch_vehicle(row["requested_id"]), fetched_at=datetime.now(UTC)
                    )
                    yield pa.RecordBatch.from_pylist([row], schema)
                    time.sleep(pause_seconds)

        return fetch_partition
