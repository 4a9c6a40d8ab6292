"""Point-in-time matching of web captures against URL blocklists and allowlists.

Effective-dated list entries are converted to validity intervals. Each capture is expanded to its
domain suffixes and path prefixes, and an as-of join keeps the entries active at fetch time.
Intervals overlapping a day are computed once per key and day, rather than once per capture.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.functions import ColumnOrName
from shopmart.llm.corpus import columns_except
from shopmart.operators.ordering import with_next_value
from shopmart.operators.skew import join_lookup
from shopmart.scratch import materialize

# Supported actions in ascending priority, which breaks ties between entries.
ACTIONS = ("remove", "allow", "block")
_OUTPUT_COLUMNS = (
    "host",
    "blocked",
    "list_name",
    "pattern",
    "action",
    "valid_from",
    "valid_to",
)
# An optional scheme and user, the host, an optional port, and the path.
_URL_PATTERN = (
    r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/\\?#]*@)?"
    r"(\[[^\]/]*\]|[^/\\?#:\s]*)(?::\d*)?([^?#\s]*)"
)
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"


def extract_host(url: ColumnOrName) -> Column:
    """Extract the lowercase host without user, port or trailing dot; null if there is none."""
    return F.nullif(
        F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(".")), F.lit("")
    )


def _extract_path_segments(url: ColumnOrName) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), r"[/\\]"), "")


def _split_host_labels(host: Column) -> Column:
    return F.when(host.rlike(_IP_ADDRESS_PATTERN), F.array(host)).otherwise(
        F.split(host, r"\.")
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert effective-dated entries to ``[valid_from, valid_to)`` validity intervals.

    An entry has a ``list_name``, a ``pattern`` (a domain, optionally with a path), one of the
    :data:`ACTIONS`, ``effective_at`` and ``expires_at``. It is valid until it expires or a newer
    entry for the same list and pattern supersedes it; a null ``valid_to`` is open-ended. Entries
    without a host, an effective time or a known action are dropped, and the rest deduplicated.
    """
    host = extract_host("pattern")
    path_segments = _extract_path_segments("pattern")
    priority = F.array_position(F.lit(list(ACTIONS)), F.lower("action"))
    valid_entries = entries.where(
        host.isNotNull() & F.col("effective_at").isNotNull() & (priority > 0)
    )
    grouped_entries = valid_entries.groupBy(
        F.struct(
            "list_name", F.concat_ws("/", host, path_segments).alias("pattern")
        ).alias("subject"),
        F.size(_split_host_labels(host)).alias("labels"),
        F.size(path_segments).alias("folders"),
        F.col("effective_at").alias("valid_from"),
    )
    top_priority_entry = F.max(
        F.struct(priority.alias("priority"), F.isnull("expires_at"), "expires_at")
    )
    changes = grouped_entries.agg(top_priority_entry.alias("entry"))
    changes = with_next_value(
        changes, "subject", ["valid_from"], F.col("valid_from"), "replaced_at"
    )
    intervals = changes.select(
        "labels",
        "folders",
        "entry.priority",
        "subject.*",
        F.get(F.lit(list(ACTIONS)), (F.col("entry.priority") - 1).cast("int")).alias(
            "action"
        ),
        "valid_from",
        F.least("entry.expires_at", "replaced_at").alias("valid_to"),
    )
    return intervals.where(
        (F.col("action") != "remove") & _ends_after(F.col("valid_from"))
    )


def _ends_after(timestamp: Column) -> Column:
    return F.coalesce(F.col("valid_to") > timestamp, F.lit(True))


def _generate_candidate_patterns(
    captures: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Explode captures to one row per candidate ``pattern``, up to the maximum entry depth."""
    max_depths = [F.zeroifnull(F.max(name)) for name in ("labels", "folders")]
    max_labels, max_segments = map(F.lit, intervals.agg(*max_depths).first())
    url_parts = {
        "labels": _split_host_labels(F.col("host")),
        "folders": _extract_path_segments("url"),
    }
    max_labels = F.greatest(max_labels, F.lit(1))
    label_counts = F.sequence(F.lit(1), F.least(F.size("labels"), max_labels))
    segment_counts = F.sequence(F.lit(0), F.least(F.size("folders"), max_segments))
    domain = F.array_join(
        F.slice("labels", -F.col("label_count"), F.col("label_count")), "."
    )
    pattern = F.concat_ws("/", domain, F.slice("folders", 1, F.col("folder_count")))
    return (
        captures.where(F.col("host").isNotNull() & F.col("fetched_at").isNotNull())
        .withColumns(url_parts)
        .withColumn("label_count", F.explode(label_counts))
        .withColumn("folder_count", F.explode(segment_counts))
        .select("capture", "fetched_at", pattern.alias("pattern"))
    )


def _join_active_intervals(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each candidate pattern to the intervals active at its fetch time."""
    join_key = F.struct("pattern", F.to_date("fetched_at").alias("day"))
    candidates = candidates.select("capture", "fetched_at", join_key.alias("slot"))
    pattern_days = candidates.select("slot.*").distinct()
    first_day = F.to_date("valid_from")
    last_day = F.to_date("valid_to")
    starting_on_day = pattern_days.join(
        intervals.withColumn("day", first_day), ["pattern", "day"]
    )
    # At most one interval per list and pattern spans each midnight, however often it changes.
    multi_day_intervals = intervals.where(F.coalesce(last_day > first_day, F.lit(True)))
    carried_over = pattern_days.join(multi_day_intervals, "pattern").where(
        (first_day < F.col("day")) & F.coalesce(F.col("day") <= last_day, F.lit(True))
    )
    daily_intervals = starting_on_day.unionByName(carried_over).withColumn(
        "slot", F.struct("pattern", "day")
    )
    matches = join_lookup(
        candidates, materialize(daily_intervals), "slot", salt_by="capture", how="inner"
    )
    fetched_at = F.col("fetched_at")
    return matches.where((F.col("valid_from") <= fetched_at) & _ends_after(fetched_at))


def apply_url_rules(
    captures: DataFrame, entries: DataFrame, salt_col: str = "page_id"
) -> DataFrame:
    """Annotate each capture with the list entry that applies to its ``url`` as of ``fetched_at``.

    See :func:`build_validity_intervals` for the schema of ``entries``. A pattern matches its domain
    and path, including subdomains and subpaths; query and fragment are ignored. Active entries
    take precedence by longest domain, then longest path, then block over allow.

    Adds ``host``, ``blocked``, and the ``list_name``, ``pattern``, ``action``, ``valid_from`` and
    ``valid_to`` of the best match, replacing any columns of those names. Captures with no match,
    host or fetch time are not blocked. Returns one row per input row: ``salt_col`` only
    distributes identical captures across tasks, and may be null or non-unique.
    """
    intervals = materialize(build_validity_intervals(entries))
    captures = captures.select(
        F.struct(F.xxhash64(salt_col).alias("salt"), "url", "fetched_at").alias(
            "capture"
        ),
        F.struct(*columns_except(captures, _OUTPUT_COLUMNS)).alias("row"),
        "url",
        "fetched_at",
        extract_host("url").alias("host"),
    )
    matches = _join_active_intervals(
        _generate_candidate_patterns(captures, intervals), intervals
    )
    best_matches = matches.groupBy("capture").agg(
        F.max(F.struct(*intervals.columns)).alias("entry")
    )
    return captures.join(best_matches, "capture", "left").select(
        "row.*",
        "host",
        F.col("entry.action").eqNullSafe("block").alias("blocked"),
        *[f"entry.{name}" for name in _OUTPUT_COLUMNS[2:]],
    )
