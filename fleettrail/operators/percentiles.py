"""Exact percentiles per group, without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from fleettrail.functions.numbers import interpolate
from fleettrail.operators.ordered_groups import OrderedGroups, Running, Span
from fleettrail.runtime.scratch import materialize

WEIGHT = "weight"


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group, with each quantile interpolated at rank ``quantile * (n - 1)``.

    Equal values are counted before the shuffle, and a cumulative count then locates each rank.
    ``extra_aggs`` are additional aggregates over the distinct values and their ``WEIGHT``.
    ``value_col`` must not contain nulls.
    """
    value_counts = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias(WEIGHT))
    )
    ranked_df = (
        OrderedGroups(keys, [value_col])
        .fitted_to(value_counts)
        .with_running(
            value_counts,
            _through=Running.sum(col(WEIGHT)),
            _all=Running.sum(col(WEIGHT), Span.WHOLE),
        )
    )

    def value_at(rank: Column) -> Column:
        return F.min(when(col("_through") > rank, col(value_col)))

    def percentile(quantile: float) -> Column:
        rank = (col("_all") - 1) * quantile
        fraction = F.max(rank - floor(rank))
        return interpolate(value_at(floor(rank)), value_at(ceil(rank)), fraction)

    percentile_aggs = [
        percentile(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return ranked_df.groupBy(*keys).agg(*extra_aggs, *percentile_aggs)
