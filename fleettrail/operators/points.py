"""Points: the fact table deduplicated by trip and timestamp, used as the input to all track analysis."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from fleettrail.functions.numbers import nan_to_null
from fleettrail.operators.ordered_groups import OrderedGroups


def dedup_sort_key() -> Column:
    """Build a struct of position and speed that sorts the preferred duplicate first.

    Duplicates from repeated loads differ mostly in speed, which can be unknown at a batch boundary.
    Prefer the highest speed, breaking ties by the lowest latitude and longitude.
    """
    speed = nan_to_null(col("speed"))
    return struct(speed.isNull(), -speed, "latitude", "longitude", speed.alias("speed"))


def compact(history: DataFrame) -> DataFrame:
    """Drop null timestamps and deduplicate by ``trip_id`` and ``tstamp``, with the row count in ``copies``."""
    return (
        history.filter("tstamp IS NOT NULL")
        .groupBy("trip_id", "tstamp")
        .agg(F.min(dedup_sort_key()).alias("best"), count("*").alias("copies"))
        .select(
            "trip_id",
            "tstamp",
            "best.latitude",
            "best.longitude",
            "best.speed",
            "copies",
        )
    )


@dataclass(frozen=True)
class Tracks:
    """Deduplicated points and their chronological order within each trip."""

    points: DataFrame
    trips: OrderedGroups

    @classmethod
    def of(cls, history: DataFrame) -> "Tracks":
        """Build tracks by deduplicating a fact table. Later windows reuse the shuffle unless a trip is hot."""
        timestamped_df = history.filter("tstamp IS NOT NULL")
        trips = OrderedGroups(["trip_id"], ["tstamp"]).fitted_to(timestamped_df)
        return cls(compact(trips.colocate(timestamped_df)), trips)

    def with_previous(self, *columns: str) -> DataFrame:
        """Return the points with ``previous_<column>`` from the preceding point in the trip."""
        return self.trips.with_previous(self.points, *columns)
