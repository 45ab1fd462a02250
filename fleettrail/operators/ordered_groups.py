"""Skew-tolerant window functions that stay exact and parallel when one group dominates the data.

A Spark window processes each group in a single task. :class:`OrderedGroups` splits each hot group
into slices of consecutive rows, runs the window per slice, and then corrects the results: lag/lead
values are recomputed for rows at slice boundaries, and running aggregates are merged with the
totals of the other slices. Only hot groups are materialized for this. All others use a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    desc_nulls_first,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from fleettrail.operators.frames import repartition_by_keys, null_safe_join
from fleettrail.operators.skew import SAMPLE_SEED, HotGroups, max_group_rows
from fleettrail.runtime.scratch import materialize

SLICE = "_slice"
# Caps the broadcast size. Beyond this limit slices get larger, but still outnumber the tasks.
MAX_SPLIT_POINTS = 65_535

_SLICES_PER_LIMIT = 4


class Span(Enum):
    """The rows within a group that a running aggregate covers."""

    BEFORE = "the rows before this one"
    THROUGH = "the rows up to and including this one"
    AFTER = "the rows after this one"
    WHOLE = "all rows"


@dataclass(frozen=True)
class Running:
    """An aggregate over a window frame, with a function to merge two partial results."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    value: Column
    span: Span

    @classmethod
    def sum(cls, value: Column, span: Span = Span.THROUGH) -> "Running":
        """Create a running sum of the non-null values; the sum is null if there are none."""
        return cls(F.sum, lambda a, b: coalesce(a + b, a, b), value, span)

    @classmethod
    def min(cls, value: Column, span: Span = Span.THROUGH) -> "Running":
        """Create a running minimum of the non-null values."""
        return cls(F.min, least, value, span)

    @classmethod
    def max(cls, value: Column, span: Span = Span.THROUGH) -> "Running":
        """Create a running maximum of the non-null values."""
        return cls(F.max, greatest, value, span)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group.

    Instantiate it directly if the groups are known to be small; otherwise call :meth:`fitted_to`.
    Split points (``cuts``) are values of the order columns, so a fitted instance works for any
    DataFrame derived from the same rows, and successive steps share one shuffle. ``width`` sets
    the partition count for :meth:`colocate` and the steps that follow it.
    """

    keys: Sequence[str]
    order: Sequence[str]
    nulls_last: bool = False
    hot: HotGroups | None = None
    cuts: DataFrame | None = None
    width: int | None = None

    def fitted_to(self, df: DataFrame) -> "OrderedGroups":
        """Detect hot groups in ``df``, which should be cheap to scan, and choose their split points."""
        return self.cut_in(df, HotGroups.find(df, self.keys))

    def cut_in(self, df: DataFrame, hot: HotGroups | None) -> "OrderedGroups":
        """Choose split points for hot groups that have already been detected; see :meth:`fitted_to`."""
        if hot is None:
            return replace(self, hot=None, cuts=None)
        target_fraction = _SLICES_PER_LIMIT / max_group_rows(df.sparkSession)
        fraction = min(target_fraction, MAX_SPLIT_POINTS / 2 / hot.estimated_rows, 0.5)
        sample_df = df.select(*self.keys, self._position().alias("_cut")).sample(
            fraction, SAMPLE_SEED
        )
        grouped_sample = (
            hot.inside(sample_df).limit(MAX_SPLIT_POINTS).groupBy(*self.keys)
        )
        split_points = grouped_sample.agg(
            sort_array(collect_set("_cut")).alias("_cuts")
        )
        return replace(self, hot=hot, cuts=materialize(split_points))

    def subdivided(self, *keys: str) -> "OrderedGroups":
        """Return a copy with additional grouping ``keys`` and the same order and split points."""
        return replace(self, keys=(*self.keys, *keys))

    def across(self, width: int | None) -> "OrderedGroups":
        """Return a copy that uses ``width`` partitions."""
        return replace(self, width=width)

    def colocate(self, df: DataFrame) -> DataFrame:
        """Partition by group so later windows and finer aggregations need no shuffle; a no-op if skewed."""
        if self.hot is not None:
            return df
        return (
            df.repartition(*self.keys)
            if self.width is None
            else repartition_by_keys(df, self.keys, self.width)
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``: 0 for unsplit groups, otherwise a slice ID that increases with the sort order."""
        if self.hot is None:
            return df.withColumn(SLICE, lit(0))
        sliced_df = null_safe_join(
            df, broadcast(self.cuts), self.hot.keys.columns, "left"
        )
        sliced_df = sliced_df.withColumns(
            {SLICE: lit(1), "_position": self._position()}
        )
        max_split_count = self.cuts.agg(F.max(array_size("_cuts"))).first()[0] or 0
        # Unroll the binary search into one projection per step to keep it in whole-stage codegen.
        for bit in reversed(range(max_split_count.bit_length())):
            candidate = col(SLICE) + (1 << bit)
            reached_split = get("_cuts", candidate - 2) <= col("_position")
            sliced_df = sliced_df.withColumn(
                SLICE, when(reached_split, candidate).otherwise(col(SLICE))
            )
        slice_id = when(col("_cuts").isNull(), 0).otherwise(col(SLICE))
        return sliced_df.select(*df.columns, slice_id.alias(SLICE))

    def with_neighbours(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        max_offset: int = 1,
    ) -> DataFrame:
        """Add new columns from window expressions that lag or lead by at most ``max_offset`` rows."""
        group_window = Window.partitionBy(*self.keys).orderBy(*self._sort())
        if self.hot is None:
            return df.withColumns(build_columns(group_window))
        slice_window = Window.partitionBy(*self.keys, SLICE).orderBy(*self._sort())

        def is_near_boundary(offset: int) -> Column:
            lag = F.lag(SLICE, offset).over(slice_window)
            lead = F.lead(SLICE, offset).over(slice_window)
            return (col(SLICE) > 0) & (lag.isNull() | lead.isNull())

        # Boundary rows have neighbours in other slices, all within 2 * max_offset rows of a split point.
        flags = {
            "_at_seam": is_near_boundary(max_offset),
            "_context": is_near_boundary(2 * max_offset),
        }
        sliced_df = repartition_by_keys(
            self.sliced(self.hot.inside(df)), [*self.keys, SLICE], self.width
        )
        windowed_df = materialize(
            sliced_df.withColumns({**build_columns(slice_window), **flags})
        )
        boundary_df = (
            windowed_df.filter("_context")
            .withColumns(build_columns(group_window))
            .filter("_at_seam")
        )
        hot_df = (
            windowed_df.filter("NOT _at_seam")
            .unionByName(boundary_df)
            .drop(SLICE, *flags)
        )
        return (
            self._uncut(df).withColumns(build_columns(group_window)).unionByName(hot_df)
        )

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous_<column>`` from the preceding row; null for the first row of a group."""
        return self.with_neighbours(
            df,
            lambda window: {
                f"previous_{name}": F.lag(name).over(window) for name in columns
            },
        )

    def with_running(self, df: DataFrame, **aggregates: Running) -> DataFrame:
        """Add running aggregates, using each keyword as the output column name."""
        window_exprs = {
            name: self._over_rows(agg, self.keys) for name, agg in aggregates.items()
        }
        if self.hot is None:
            return df.withColumns(window_exprs)
        sliced_df = materialize(self.sliced(self.hot.inside(df)))
        slice_keys = [*self.keys, SLICE]
        slice_totals = (
            sliced_df.filter(col(SLICE) > 0)
            .groupBy(*slice_keys)
            .agg(
                *[
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        carry_exprs = [
            self._over_slices(agg, col(name)).alias(name)
            for name, agg in aggregates.items()
        ]
        carry_df = broadcast(
            slice_totals.select(*slice_keys, struct(*carry_exprs).alias("_carried"))
        )

        def merge_partials(name: str, agg: Running) -> Column:
            if agg.span is Span.WHOLE:
                return coalesce(col("_carried")[name], self._over_rows(agg, slice_keys))
            return agg.merge(col("_carried")[name], self._over_rows(agg, slice_keys))

        hot_df = (
            null_safe_join(
                repartition_by_keys(sliced_df, slice_keys, self.width),
                carry_df,
                slice_keys,
                "left",
            )
            .withColumns(
                {name: merge_partials(name, agg) for name, agg in aggregates.items()}
            )
            .drop(SLICE, "_carried")
        )
        return self._uncut(df).withColumns(window_exprs).unionByName(hot_df)

    def _uncut(self, df: DataFrame) -> DataFrame:
        return repartition_by_keys(self.hot.outside(df), self.keys, self.width)

    def _over_rows(self, agg: Running, partition_keys: Sequence[str]) -> Column:
        # Spark re-scans an unbounded-following frame for every row, so AFTER reverses the sort instead.
        frame_ends = {
            Span.THROUGH: Window.currentRow,
            Span.WHOLE: Window.unboundedFollowing,
        }
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*self._sort(backwards=agg.span is Span.AFTER))
            .rowsBetween(Window.unboundedPreceding, frame_ends.get(agg.span, -1))
        )
        return agg.aggregate(agg.value).over(window)

    def _over_slices(self, agg: Running, total: Column) -> Column:
        window = Window.partitionBy(*self.keys)
        if agg.span is not Span.WHOLE:
            direction = desc(SLICE) if agg.span is Span.AFTER else asc(SLICE)
            window = window.orderBy(direction).rowsBetween(
                Window.unboundedPreceding, -1
            )
        return agg.aggregate(total).over(window)

    def _sort(self, backwards: bool = False) -> list[Column]:
        if self.nulls_last:
            direction = desc_nulls_first if backwards else asc_nulls_last
        else:
            direction = desc if backwards else asc
        return [direction(name) for name in self.order]

    def _position(self) -> Column:
        """Build a struct sort key that matches the row order."""
        fields = []
        for name in self.order:
            if self.nulls_last:
                fields.append(col(name).isNull().alias(f"no_{name}"))
            fields.append(col(name))
        return struct(*fields)
