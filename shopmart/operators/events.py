"""Per-visitor event analytics: sessionization, funnels and trailing windows.

A crawler can generate a third of all events, so no operator here sorts one visitor's raw events
in a single task.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.functions.dates import day_of, time_bucket_start
from shopmart.operators.ordering import with_running_sums
from shopmart.scratch import materialize


def build_session_fragments(
    events: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Pre-aggregate events into session fragments for :func:`merge_sessions`.

    Events in the same time bucket of width ``gap`` always share a session, so each key is reduced
    to one row per bucket before the shuffle.
    """
    bucketed = events.withColumn("_slot", time_bucket_start(time_col, gap))
    fragments = bucketed.groupBy(key, "_slot").agg(
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("session_end"),
        *[aggregate.alias(name) for name, aggregate in sums.items()],
    )
    return fragments.drop("_slot")


def merge_sessions(fragments: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's fragments that are at most ``gap`` apart, and add ``session_no``.

    Fragments may overlap, and may be complete sessions from an earlier merge. All other columns
    are summed.
    """
    bounds = ("session_start", "session_end")
    window = Window.partitionBy(key).orderBy(*bounds)
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col("session_start") > max_prev_end + F.lit(gap), F.lit(True)
    )
    numbered = fragments.withColumn("_opens", is_new_session).withColumn(
        "session_no", F.count_if("_opens").over(window).cast("int")
    )
    return numbered.groupBy(key, "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *[
            F.sum(name).alias(name)
            for name in fragments.columns
            if name not in (key, *bounds)
        ],
    )


def _get_step_times(
    events: DataFrame, key: str, time_col: str, steps: Sequence[Column]
) -> DataFrame:
    """Return each key's earliest timestamp for ``_step`` 0 and distinct ones for later steps."""
    step = F.col("_step")
    flagged = events.select(
        key, time_col, F.posexplode(F.array(*steps)).alias("_step", "_is_taken")
    )
    grouped = (
        flagged.dropna()
        .where("_is_taken")
        .groupBy(key, step, F.when(step > 0, F.col(time_col)))
    )
    return grouped.agg(F.min(time_col).alias(time_col)).select(key, step, time_col)


def compute_funnel(
    events: DataFrame,
    key: str,
    time_col: str,
    steps: Sequence[Column],
    conversion_window: timedelta,
) -> DataFrame:
    """Count the keys that ``reached`` each ``step_no``, with first and previous step counts.

    A key enters the funnel at its earliest first-step event. It reaches each later step at the
    earliest matching event after the previous step, if within ``conversion_window`` of entry.
    """
    step_times = materialize(_get_step_times(events, key, time_col, steps))
    step = F.col("_step")
    entry_cols = {
        "_reached_at": F.col(time_col),
        "_deadline": F.col(time_col) + F.lit(conversion_window),
    }
    stages = [
        step_times.where(step == 0).withColumns(entry_cols).select(key, *entry_cols)
    ]
    for index in range(1, len(steps)):
        # Adding the day to the join key distributes a hot key and skips its events on other days.
        eligible_days = F.explode(
            F.sequence(day_of("_reached_at"), day_of("_deadline"))
        )
        candidates = step_times.where(step == index).select(
            key, time_col, day_of(time_col).alias("_day")
        )
        matches = candidates.join(
            stages[-1].withColumn("_day", eligible_days), [key, "_day"]
        ).where(
            (F.col(time_col) > F.col("_reached_at"))
            & (F.col(time_col) <= F.col("_deadline"))
        )
        reached = matches.groupBy(key, "_deadline").agg(
            F.min(time_col).alias("_reached_at")
        )
        stages.append(materialize(reached))

    stage_counts = F.array(
        *[stage.agg(F.count("*")).scalar() for stage in stages]
    ).alias("sizes")
    summary = events.sparkSession.range(1, numPartitions=1).select(stage_counts)
    return summary.select(
        "sizes", F.posexplode("sizes").alias("position", "reached")
    ).select(
        (F.col("position") + 1).alias("step_no"),
        "reached",
        F.get("sizes", 0).alias("reached_first"),
        F.get("sizes", F.col("position") - 1).alias("reached_previous"),
    )


def aggregate_trailing_window(
    events: DataFrame,
    key: str,
    time_col: str,
    event_id: str,
    is_anchor: Column,
    value: str,
    lookback: timedelta,
) -> DataFrame:
    """For each event matching ``is_anchor``, aggregate its key's non-null values over ``lookback``.

    The window ends at the event and both bounds are inclusive. Returns ``event_id`` and the
    ``count``, ``first`` and ``last`` of the values. Events with an empty window are omitted.

    Values and window boundary markers are numbered in one distributed sort. Each window then
    becomes an index range, which avoids a range join against the events it contains.
    """
    start_kind, value_kind, end_kind = 0, 1, 2

    def build_marker(kind: int, timestamp: Column, condition: Column) -> Column:
        return F.when(
            condition, F.struct(timestamp.alias("_moment"), F.lit(kind).alias("_kind"))
        )

    markers = F.array(
        build_marker(start_kind, F.col(time_col) - F.lit(lookback), is_anchor),
        build_marker(value_kind, F.col(time_col), F.col(value).isNotNull()),
        build_marker(end_kind, F.col(time_col), is_anchor),
    )
    timeline = events.dropna(subset=[key]).select(
        key, event_id, value, F.inline(F.array_compact(markers))
    )
    kind = F.col("_kind")
    numbered = with_running_sums(
        timeline,
        [key, "_moment", "_kind", event_id],
        {"_seen": (kind == value_kind).cast("int")},
    )
    values = numbered.where(kind == value_kind).select("_seen", value)
    windows = (
        numbered.where(kind != value_kind)
        .groupBy(event_id)
        .agg((F.min("_seen") + 1).alias("_from"), F.max("_seen").alias("_to"))
        .where(F.col("_from") <= F.col("_to"))
    )
    return (
        windows.join(values.toDF("_from", "first"), "_from")
        .join(values.toDF("_to", "last"), "_to")
        .select(
            event_id,
            (F.col("_to") - F.col("_from") + 1).alias("count"),
            "first",
            "last",
        )
    )
