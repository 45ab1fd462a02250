"""Parquet tables with atomic, idempotent writes.

Each write goes to a hidden staging directory that is then renamed to ``commit=<number>-<label>``.
Readers never see partial writes, and a write whose label is already committed is skipped. Files are
never overwritten or deleted. Like a streaming checkpoint, a table supports one writer at a time and
requires a file system with atomic directory renames.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, some, struct
from pyspark.sql.types import StructType

from fleettrail.operators.frames import (
    repartition_by_keys,
    null_safe_join,
    sort_partition_count,
)
from fleettrail.runtime.files import Folder
from fleettrail.runtime.scratch import materialize, materialize_table

_COMMIT_PATTERN = re.compile(r"commit=(?P<number>\d{10})-(?P<label>[\w.-]+)")
_SNAPSHOT_PREFIX = "snapshot-"
# Cap row group size: readings compress so well that a default-sized group takes one task minutes to process.
_WRITE_OPTIONS = {"parquet.block.row.count.limit": "200000"}


class Target(Protocol):
    """A sink that a load appends rows to."""

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Atomically append the target's columns from ``df``, unless ``label`` is already committed."""


class AppendTable:
    """An append-only Parquet table. ``schema`` is a DDL string that selects the columns to store.

    Each commit is partitioned by ``split_by``. ``rebalance`` adds a shuffle to reduce the file count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        split_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.split_by = split_by
        self.rebalance = rebalance

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first."""
        return list(self._commits())

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return label is not None and label in self._commits()

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Atomically append ``df``, unless ``label`` is already committed."""
        label = label or uuid.uuid4().hex
        commits = self._commits()
        if label in commits:
            return
        commit_number = (
            max((int(commit["number"]) for commit in commits.values()), default=0) + 1
        )
        commit_name = f"commit={commit_number:010d}-{label}"
        if not _COMMIT_PATTERN.fullmatch(commit_name):
            raise ValueError(
                f"a label consists of letters, digits, '_', '.' and '-': {label!r}"
            )
        output_df = df.select(*self.schema.names)
        if self.split_by and self.rebalance:
            output_df = output_df.hint("rebalance", *self.split_by)
        staging_dir = self.folder / f"_staging-{uuid.uuid4().hex}"
        output_df.write.options(**_WRITE_OPTIONS).partitionBy(*self.split_by).parquet(
            str(staging_dir)
        )
        staging_dir.rename(self.folder / commit_name)

    def read(self) -> DataFrame:
        """Read all rows, including those from pre-existing Parquet files in the table directory."""
        if not self.folder.exists():
            return self.read_commits([]).drop("commit")
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", not self.split_by
        )
        return reader.parquet(str(self.folder)).select(*self.schema.names)

    def read_commits(self, labels: Sequence[str]) -> DataFrame:
        """Read the given commits, with a ``commit`` column that sorts from oldest to newest."""
        commit_dirs = self.commit_folders()
        return self.read_folders([commit_dirs[label] for label in labels])

    def commit_folders(self) -> dict[str, str]:
        """Map each commit label to its directory name, oldest first."""
        return {label: commit.group() for label, commit in self._commits().items()}

    def read_folders(self, relative_paths: Sequence[str]) -> DataFrame:
        """Read commit directories or their partitions, with the same columns as :meth:`read_commits`."""
        schema = StructType([*self.schema.fields]).add("commit", "string")
        if not relative_paths:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        base_path = str(self.folder)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*[f"{base_path}/{path}" for path in relative_paths])

    def lookup(self, keys_df: DataFrame, before: str) -> DataFrame:
        """Return matching rows committed prior to the label ``before``. See :func:`filter_by_keys`."""
        labels = list(takewhile(lambda label: label != before, self.labels()))
        df = self.read_commits(labels).drop("commit")
        return filter_by_keys(df, keys_df) if labels else df

    def _commits(self) -> dict[str, re.Match]:
        matches = (_COMMIT_PATTERN.fullmatch(name) for name in self.folder.names())
        return {commit["label"]: commit for commit in matches if commit}


class KeyedTable:
    """A merge-on-read table with one current row per key, for views bounded by fleet size or date range.

    An upsert writes only changed rows, and a read returns the latest version of each key. Every
    ``compact_after`` upserts, the current rows are compacted into a snapshot that later reads start from.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_after: int = 64,
    ):
        self.key = key
        self.compact_after = compact_after
        self._versions = AppendTable(spark, path, f"{schema}, deleted boolean")
        self._columns = self._versions.schema.names[:-1]

    def labels(self) -> list[str]:
        """Return the labels of committed upserts, oldest first."""
        return [
            label
            for label in self._versions.labels()
            if not label.startswith(_SNAPSHOT_PREFIX)
        ]

    def has(self, label: str | None) -> bool:
        """Return whether an upsert with this label has been committed."""
        return self._versions.has(label)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Atomically upsert one row per key. Rows with ``deleted`` set to true are tombstones."""
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", lit(False))
        self._versions.append(df, label)
        self.compact(self.compact_after)

    def compact(self, max_commits: int = 1) -> None:
        """Write a compacted snapshot if reads would merge more than ``max_commits`` commits."""
        if len(self._live_labels()) > max_commits:
            current_df = self.read().withColumn("deleted", lit(False))
            self._versions.append(
                current_df.repartitionByRange(*self.key),
                _SNAPSHOT_PREFIX + uuid.uuid4().hex,
            )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        labels = self._live_labels()
        return self._current(self._versions.read_commits(labels), len(labels))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``. Upserts must never change the lookup columns."""
        labels = self._live_labels()
        versions = self._versions.read_commits(labels)
        return self._current(
            filter_by_keys(versions, keys_df) if labels else versions, len(labels)
        )

    def _live_labels(self) -> list[str]:
        labels = self._versions.labels()
        snapshot_indices = [
            index
            for index, label in enumerate(labels)
            if label.startswith(_SNAPSHOT_PREFIX)
        ]
        return labels[max(snapshot_indices, default=0) :]

    def _current(self, versions: DataFrame, commit_count: int) -> DataFrame:
        latest_df = self._newest(versions) if commit_count > 1 else versions
        return latest_df.filter("NOT deleted").select(*self._columns)

    def _newest(self, versions: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self._versions.schema.names if name not in self.key
        ]
        latest_values = max_by(struct(*value_columns), "commit").alias("newest")
        return (
            versions.groupBy(*self.key).agg(latest_values).select(*self.key, "newest.*")
        )


@dataclass(frozen=True)
class MergedDays:
    """The current ``rows`` for selected ``days`` of a :class:`DailyTable`, valid until its next upsert."""

    days: set[str]
    rows: DataFrame


class DailyTable(KeyedTable):
    """A keyed table partitioned by day, so lookups and compaction scan only part of a growing history.

    Rows are partitioned by the date of the ``dated_by`` column, which must never change for a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        dated_by: str,
        compact_after: int = 64,
    ):
        super().__init__(spark, path, schema, key, compact_after)
        storage_schema = f"{schema}, deleted boolean, day string"
        self._versions = AppendTable(
            spark, path, storage_schema, ["day"], rebalance=False
        )
        self._day = coalesce(
            col(dated_by).cast("date").cast("string"), lit("none")
        ).alias("day")
        self._days_in: dict[str, list[str]] = {}

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Atomically upsert one row per key. Rows with ``deleted`` set to true are tombstones."""
        super().upsert(df.withColumn("day", self._day), label)

    def compact(self, max_commits: int = 1) -> None:
        """Compact only the day partitions whose reads would merge more than ``max_commits`` commits."""
        to_compact = [
            path
            for paths in self._live_folders().values()
            if len(paths) > max_commits
            for path in paths
        ]
        if to_compact:
            latest_df = self._newest(self._versions.read_folders(to_compact))
            self._versions.append(
                latest_df.repartitionByRange("day", *self.key),
                _SNAPSHOT_PREFIX + uuid.uuid4().hex,
            )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to ``days`` in ``YYYY-MM-DD`` format."""
        paths_per_day = [
            paths
            for day, paths in self._live_folders().items()
            if days is None or day in days
        ]
        versions = self._versions.read_folders(
            [path for paths in paths_per_day for path in paths]
        )
        return self._current(versions, max(map(len, paths_per_day), default=0))

    def beside(self, df: DataFrame, merged: MergedDays | None = None) -> DataFrame:
        """Return the current rows of the day partitions that could contain matches for ``df``.

        All rows in ``merged`` are included as is, and their partitions are not read again.
        """
        days = self._days_beside(df)
        return (
            self.read(days)
            if merged is None
            else merged.rows.unionByName(self.read(days - merged.days))
        )

    def merge_beside(self, df: DataFrame) -> MergedDays:
        """Read the same partitions as :meth:`beside`, merging their versions once for repeated lookups."""
        days = self._days_beside(df)
        current_df = self.read(days)
        needs_merge = any(
            len(paths) > 1 for day, paths in self._live_folders().items() if day in days
        )
        return MergedDays(days, materialize(current_df) if needs_merge else current_df)

    def lookup(self, keys_df: DataFrame, merged: MergedDays | None = None) -> DataFrame:
        """Return current rows matching ``keys_df``, which must include the date and should be cheap to compute."""
        return null_safe_join(
            self.beside(keys_df, merged),
            keys_df.distinct(),
            keys_df.columns,
            "left_semi",
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        return super()._newest(
            repartition_by_keys(versions, self.key, sort_partition_count(versions))
        )

    def _days_beside(self, df: DataFrame) -> set[str]:
        day_rows = (
            self._days_of(df).distinct().collect() if self._versions.labels() else []
        )
        return {day for (day,) in day_rows}

    def _days_of(self, df: DataFrame) -> DataFrame:
        return df.select(self._day)

    def _live_folders(self) -> dict[str, list[str]]:
        """Map each day to its partition directories, starting from its latest snapshot."""
        paths_by_day = defaultdict(list)
        for label, commit in self._versions.commit_folders().items():
            if commit not in self._days_in:
                names = (self._versions.folder / commit).names()
                if any(name.endswith(".parquet") for name in names):
                    raise ValueError(
                        f"{self._versions.folder} is not split by day; build it anew"
                    )
                self._days_in[commit] = [
                    name.removeprefix("day=")
                    for name in names
                    if name.startswith("day=")
                ]
            for day in self._days_in[commit]:
                if label.startswith(_SNAPSHOT_PREFIX):
                    paths_by_day[day].clear()
                paths_by_day[day].append(f"{commit}/day={day}")
        return paths_by_day


class TripTable(DailyTable):
    """A daily table that also supports lookups by ``trip_id`` alone, regardless of ID order.

    A two-column index maps each trip to its day partitions. The index is written before the data,
    so an interrupted write can leave extra index entries but never missing ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        dated_by: str,
    ):
        super().__init__(spark, path, schema, key, dated_by)
        self._dated_by = dated_by
        self._index = AppendTable(
            spark, f"{path}/_trip_days", "trip_id bigint, day string"
        )

    def index(self, df: DataFrame, label: str | None = None) -> None:
        """Index the trip and day pairs in ``df`` before one or more upserts write its rows."""
        self._index.append(df.select("trip_id", self._day).distinct(), label)

    def upsert(
        self, df: DataFrame, label: str | None = None, indexed: bool = False
    ) -> None:
        """Atomically upsert one row per key. ``df`` is evaluated twice unless it is already ``indexed``."""
        if not indexed:
            self.index(df, label)
        super().upsert(df, label)

    def _days_of(self, df: DataFrame) -> DataFrame:
        if self._dated_by in df.columns:
            return super()._days_of(df)
        index_df = self._index.read_commits(self._index.labels())
        trip_ids = df.select("trip_id").distinct()
        return null_safe_join(index_df, trip_ids, ["trip_id"], "left_semi").select(
            "day"
        )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df``, using a null-safe semi join.

    The first key column should increase over time, like a message ID or a window: its range filter is
    pushed down to the scan to skip older files. The keys are materialized first so that Spark knows
    their size and broadcasts them only if they are small enough.
    """
    distinct_keys = materialize_table(keys_df.distinct())
    first_key = col(keys_df.columns[0])
    low, high, has_null = distinct_keys.agg(
        F.min(first_key), F.max(first_key), some(first_key.isNull())
    ).first()
    in_range = first_key.between(low, high) | (first_key.isNull() & lit(bool(has_null)))
    return null_safe_join(
        df.filter(in_range), distinct_keys, keys_df.columns, "left_semi"
    )
