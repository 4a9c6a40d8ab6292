"""Change tracking: snapshot diffs, slowly changing dimensions (SCD) and as-of lookups.

Histories have a daily grain, so a key has at most one version per calendar day regardless of
how often it changes. This bound makes the windows in this module safe for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmart.operators.partitioning import spread
from shopmart.operators.quality import deduplicate


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two snapshots that have the same columns and one row per key.

    Returns the keys, a ``change_type`` of ``inserted``, ``deleted``, ``updated`` or ``unchanged``,
    and each side's non-key columns as the structs ``old`` and ``new``.
    """
    values = F.struct(*[name for name in old.columns if name not in keys])
    joined = old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    return joined.select(*keys, change_type.alias("change_type"), "old", "new")


def apply_scd1(
    dimension: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Upsert each key's latest change into an SCD Type 1 dimension, including null values.

    The dimension stores the ``order_by`` values of the last applied change (initially null), so
    stale or replayed changes are ignored. Columns missing from ``changes`` are preserved.
    """
    latest = deduplicate(changes, keys, order_by).select(
        *keys, F.struct("*").alias("_change")
    )
    change = F.col("_change")
    is_newer = change.isNotNull() & (
        F.struct(*[change[name].alias(name) for name in order_by]) > F.struct(*order_by)
    )
    updates = {
        name: F.when(is_newer, change[name]).otherwise(F.col(name))
        for name in changes.columns
        if name not in keys
    }
    return (
        dimension.join(latest, list(keys), "full")
        .withColumns(updates)
        .select(dimension.columns)
    )


def build_scd2(
    changes: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    effective_on: str,
    sequence: str,
) -> DataFrame:
    """Build an SCD Type 2 history with validity intervals ``[valid_from, valid_to)``.

    Keeps the change with the highest ``sequence`` per key and day. A change creates a new version
    only if it modifies a tracked column.
    """
    projected = changes.select(*keys, *tracked_cols, effective_on, sequence)
    daily_latest = deduplicate(projected, [*keys, effective_on], [sequence])
    window = Window.partitionBy(*keys).orderBy(effective_on)
    state = F.struct(*tracked_cols)
    version_starts = daily_latest.withColumn(
        "_before", F.lag(state).over(window)
    ).where(~state.eqNullSafe(F.col("_before")))
    versions = version_starts.select(
        *keys,
        F.row_number().over(window).alias("version_no"),
        *tracked_cols,
        F.col(effective_on).alias("valid_from"),
        F.lead(effective_on).over(window).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def snapshots_to_scd2(
    snapshots: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    date_col: str,
) -> DataFrame:
    """Convert full snapshots into an SCD Type 2 history, with gaps where a key is absent."""
    next_date = F.lead(date_col).over(Window.orderBy(date_col))
    dates = snapshots.select(date_col).distinct().withColumn("_until", next_date)
    # Snapshot dates are safe to broadcast: at most one row per calendar day.
    intervals = (
        snapshots.select(*keys, *tracked_cols, date_col)
        .distinct()
        .join(F.broadcast(dates), date_col)
    )
    window = Window.partitionBy(*keys).orderBy(date_col)
    is_same_version = (
        F.lag(F.struct("_until", *tracked_cols))
        .over(window)
        .eqNullSafe(F.struct(F.col(date_col).alias("_until"), *tracked_cols))
    )
    numbered = intervals.withColumn("_starts", ~is_same_version).withColumn(
        "version_no", F.count_if("_starts").over(window).cast("int")
    )
    versions = numbered.groupBy(*keys, "version_no", *tracked_cols).agg(
        F.min(date_col).alias("valid_from"),
        F.max_by("_until", date_col).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def lookup_as_of(
    fact: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    day: str,
    attributes: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Add the attributes of the version effective on each fact's day, or null if there is none.

    A range join would compare every row of a hot key with every version. Instead, the version is
    resolved once per key and day, then equi-joined. ``fact`` is read twice. If it has few rows
    per key and day, pass its ``row_count`` to bound the partition size.
    """
    version = F.struct("valid_to", *attributes).alias("_version")
    versions = history.select(*keys, F.col("valid_from").alias(day), version)
    fact = spread(fact, [*keys, day], row_count)
    lookup_keys = fact.select(*keys, day).dropna().distinct()
    timeline = spread(
        versions.unionByName(lookup_keys, allowMissingColumns=True), keys, row_count
    )
    is_lookup_row = F.col("_version").isNull()
    window = Window.partitionBy(*keys).orderBy(day, is_lookup_row)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    effective_versions = (
        timeline.withColumn(
            "_latest", F.last("_version", ignorenulls=True).over(window)
        )
        .where(is_lookup_row & F.col("_latest").isNotNull())
        .select(*keys, day, "_latest.*")
        .where(F.col("valid_to").isNull() | (F.col(day) < F.col("valid_to")))
    )
    return fact.join(effective_versions, [*keys, day], "left").select(
        *fact.columns, *attributes
    )


def lookup_overlapping_intervals(
    days: DataFrame, intervals: DataFrame, key: str, day: str, sequence: str
) -> DataFrame:
    """Add ``span``, the ``intervals`` row effective for each distinct key and day, or null.

    Intervals cover ``[valid_from, valid_to)``; a null ``valid_to`` is open-ended. Overlaps are
    resolved by the latest start, then by the highest ``sequence``.
    """
    # Prune intervals covered by a higher-sequence one with the same start, leaving few per day.
    end_day = F.coalesce(F.unix_date("valid_to"), F.lit(2**31 - 1))
    window = Window.partitionBy(key, "valid_from").orderBy(F.desc(sequence))
    is_superseded = end_day <= F.max(end_day).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = (
        deduplicate(intervals, [key, "valid_from", "valid_to"], [sequence])
        .select(
            F.struct("*").alias("span"),
            is_superseded.eqNullSafe(True).alias("_is_outlasted"),
        )
        .where(~F.col("_is_outlasted"))
    )
    interval, as_of = F.col("span"), F.col(day)
    is_effective = (interval["valid_from"] <= as_of) & F.coalesce(
        as_of < interval["valid_to"], F.lit(True)
    )
    matches = days.join(
        candidates, (F.col(key) == interval[key]) & is_effective, "left"
    )
    latest_interval = F.max_by(
        interval, F.struct(interval["valid_from"], interval[sequence])
    )
    return matches.groupBy(days.columns).agg(latest_interval.alias("span"))


def replace_groups(
    existing: DataFrame, keys: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Delete all existing rows matching the distinct ``keys`` and insert ``replacements``.

    Keys without replacement rows are deleted. The operation is idempotent.
    """
    unchanged = existing.join(keys, keys.columns, "left_anti")
    return unchanged.select(existing.columns).unionByName(
        replacements.select(existing.columns)
    )
