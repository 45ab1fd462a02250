"""Point-in-time filtering of web page captures against the blocklists and allowlists in effect at fetch time.

Dated list entries are converted to validity intervals, and an as-of join finds the active intervals for
each capture. Only DataFrame operations are used: no Python runs on the executors, and the lists do not
need to be small enough to broadcast.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    expr,
    greatest,
    isnull,
    last,
    lead,
    least,
    lit,
    nullif,
    pmod,
    reverse,
    sequence,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    xxhash64,
)

from fleettrail.llm.tasks import unique_column_name
from fleettrail.llm.urls import host_labels, path_segments

# In ascending precedence, to break ties between entries with the same list, pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
PERIOD = timedelta(days=7)
NUM_SALTS = 64

# Sentinels in epoch microseconds, before and after any timestamp in the years 1 to 9999.
_ALWAYS, _NEVER = -(1 << 62), 1 << 62
_PARTITION_KEYS = ["pattern", "period", "salt"]


def filter_urls(
    captures: DataFrame,
    entries: DataFrame,
    period: timedelta = PERIOD,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Add a ``blocked`` flag and the deciding list entry to each capture of ``url`` at ``fetched_at``.

    An entry has a ``list_name``, a ``pattern``, an ``action`` from ``ACTIONS``, ``effective_at`` and
    ``expires_at``. The pattern ``example.com/games`` matches that host and its subdomains, and that path
    and its subpaths. An entry is active from ``effective_at`` (inclusive) until it expires or is
    superseded by the next entry for the same list and pattern (exclusive). Active entries are ranked by
    longest host, then longest path, then block over allow, then the list name that sorts last.
    ``list_name``, ``list_pattern`` and ``listed_at`` identify the top-ranked entry. If no active entry
    matches, they are null and the capture is not blocked.

    Hot patterns are split by ``period`` and ``salts`` to reduce skew. Neither affects the result.

    A null or hostless URL matches nothing. A null fetch time is later than all dates, a null
    ``effective_at`` is earlier than all dates, and a null ``expires_at`` means no expiry. Entries without
    a host or a known action are ignored, and a null list name is treated as empty. Each capture produces
    one row, including duplicates. Existing columns with the output names are replaced, and either input
    may be empty.
    """
    period_us = period // timedelta(microseconds=1)
    changes = _build_rule_changes(entries)
    lookups = captures.select(
        col("url"), _epoch_micros("fetched_at", _NEVER - 1).alias("at")
    )
    lookups = lookups.filter("url IS NOT NULL").distinct()
    matches = _join_as_of(
        _build_probes(lookups, changes, period_us, salts),
        _build_validity_intervals(changes, period_us),
        period_us,
    )

    match_column = unique_column_name(captures, "verdict")
    ranking = struct("labels", "depth", "blocks", "list_name", "pattern", "valid_from")
    best_matches = matches.groupBy("url", "at").agg(F.max(ranking).alias("entry"))
    best_matches = best_matches.toDF(
        f"{match_column}_url", f"{match_column}_at", match_column
    )
    join_condition = [
        col("url") == col(f"{match_column}_url"),
        _epoch_micros("fetched_at", _NEVER - 1) == col(f"{match_column}_at"),
    ]
    entry = col(match_column)
    output_columns = {
        "blocked": coalesce(entry["blocks"], lit(False)),
        "list_name": entry["list_name"],
        "list_pattern": entry["pattern"],
        "listed_at": timestamp_micros(nullif(entry["valid_from"], lit(_ALWAYS))),
    }
    return (
        captures.join(best_matches, join_condition, "left")
        .withColumns(output_columns)
        .drop(*best_matches.columns)
    )


def _build_rule_changes(entries: DataFrame) -> DataFrame:
    """Parse entries and keep the highest-precedence change per list, pattern and effective time."""
    parsed = entries.select(
        coalesce("list_name", lit("")).alias("list_name"),
        host_labels(col("pattern")).alias("host"),
        path_segments(col("pattern")).alias("path"),
        array_position(lit(list(ACTIONS)), col("action")).alias("strength"),
        _epoch_micros("effective_at", _ALWAYS).alias("valid_from"),
        _epoch_micros("expires_at", _NEVER).alias("expiry"),
    ).filter("size(host) > 0 AND strength > 0")
    return parsed.groupBy(
        "list_name",
        _url_pattern(col("host"), col("path")).alias("pattern"),
        F.size("host").alias("labels"),
        F.size("path").alias("depth"),
        "valid_from",
    ).agg(F.max(struct("strength", "expiry")).alias("change"))


def _build_validity_intervals(changes: DataFrame, period_us: int) -> DataFrame:
    """Convert changes to validity intervals that end at expiry or the next change, whichever is earlier.

    The next change is either in the same period or the first change of a later period.
    """
    rule_keys = ["list_name", "pattern"]
    bucketed_df = changes.withColumn("period", _time_bucket("valid_from", period_us))
    first_changes = bucketed_df.groupBy(*rule_keys, "period").agg(
        F.min("valid_from").alias("opening")
    )
    next_period_change = lead("opening").over(
        Window.partitionBy(*rule_keys).orderBy("period")
    )
    joined_df = bucketed_df.join(
        first_changes.withColumn("opening", next_period_change), [*rule_keys, "period"]
    )
    next_change = lead("valid_from").over(
        Window.partitionBy(*rule_keys, "period").orderBy("valid_from")
    )
    action = element_at(lit(list(ACTIONS)), col("change.strength").cast("int"))
    intervals = joined_df.withColumn(
        "valid_to", least(next_change, "opening", "change.expiry")
    )
    return intervals.filter(
        (action != "remove") & (col("valid_from") < col("valid_to"))
    ).select(
        *rule_keys,
        "labels",
        "depth",
        (action == "block").alias("blocks"),
        "valid_from",
        "valid_to",
    )


def _build_probes(
    lookups: DataFrame, changes: DataFrame, period_us: int, salts: int
) -> DataFrame:
    """Explode each capture into every pattern that could match it, up to the longest listed host and path."""
    max_labels, max_depth = (
        size or 0 for size in changes.agg(F.max("labels"), F.max("depth")).first()
    )

    def explode_prefixes(column: str, min_size: int, max_size: int) -> Column:
        sizes = sequence(
            lit(min_size), greatest(lit(min_size), least(F.size(column), lit(max_size)))
        )
        return explode(transform(sizes, lambda size: F.slice(column, 1, size)))

    return (
        lookups.withColumns(
            {"host": host_labels(col("url")), "path": path_segments(col("url"))}
        )
        .withColumn("host", explode_prefixes("host", 1, max_labels))
        .withColumn("path", explode_prefixes("path", 0, max_depth))
        .select(
            "url",
            "at",
            _url_pattern(col("host"), col("path")).alias("pattern"),
            _time_bucket("at", period_us).alias("period"),
            pmod(xxhash64("url", "at"), lit(salts)).alias("salt"),
        )
    )


def _join_as_of(probes: DataFrame, intervals: DataFrame, period_us: int) -> DataFrame:
    """Join each probe to the interval from each list that is active at the probe's timestamp.

    Intervals are replicated to the (pattern, period, salt) partitions that probe their pattern. Probes
    and intervals are sorted together within each partition, so the cost scales with their sum rather
    than their product.
    """
    probe_partitions = probes.groupBy("pattern", "period").agg(
        collect_set("salt").alias("salt")
    )
    overlaps = col("period").between(
        _time_bucket("valid_from", period_us), _time_bucket("valid_to - 1", period_us)
    )
    replicated_df = (
        probe_partitions.join(intervals, "pattern")
        .filter(overlaps)
        .withColumn("salt", explode("salt"))
    )
    interval = struct("labels", "depth", "blocks", "valid_from", "valid_to").alias(
        "interval"
    )
    interval_starts = replicated_df.select(
        *_PARTITION_KEYS, "list_name", col("valid_from").alias("at"), interval
    )
    list_probes = probes.join(
        interval_starts.select(*_PARTITION_KEYS, "list_name").distinct(),
        _PARTITION_KEYS,
    )

    window = Window.partitionBy(*_PARTITION_KEYS, "list_name").orderBy(
        "at", isnull("interval")
    )
    latest = last("interval", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged_df = interval_starts.unionByName(
        list_probes, allowMissingColumns=True
    ).withColumn("interval", latest)
    matched_df = merged_df.filter("url IS NOT NULL AND at < `interval`.valid_to")
    return matched_df.select("url", "at", "list_name", "pattern", "interval.*")


def _url_pattern(host: Column, path: Column) -> Column:
    return concat_ws("/", array_join(reverse(host), "."), path)


def _epoch_micros(name: str, default: int) -> Column:
    return coalesce(unix_micros(col(name).cast("timestamp")), lit(default))


def _time_bucket(time_expr: str, period_us: int) -> Column:
    return expr(f"({time_expr}) div {period_us}")
