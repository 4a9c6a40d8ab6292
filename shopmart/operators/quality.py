"""Data quality operators for cleaning, validating and profiling raw tables."""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.functions.money import total
from shopmart.functions.text import strip_padding
from shopmart.operators.skew import join_lookup
from shopmart.scratch import materialize

Parser = Callable[[Column], Column]


def standardize(df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Strip padding from string columns and replace them with their parsed values.

    Adds ``unparsed_fields``, the number of non-blank values in each row that parsed to null.
    """
    parsed = df.withColumns(
        {f"_text_{name}": strip_padding(name) for name in parsers}
    ).withColumns(
        {name: parse(F.col(f"_text_{name}")) for name, parse in parsers.items()}
    )
    failures = [
        F.col(f"_text_{name}").isNotNull() & F.col(name).isNull() for name in parsers
    ]
    counted = parsed.withColumn(
        "unparsed_fields", sum(flag.cast("int") for flag in failures)
    )
    return counted.select(*df.columns, "unparsed_fields")


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row per key by ``order_by``, optionally with the key's row count.

    Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    counts = [F.count("*").alias(count_as)] if count_as else []
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    deduplicated = df.groupBy(*keys).agg(latest, *counts).select("*", "_last.*")
    return deduplicated.select(*df.columns, *([count_as] if count_as else []))


def validate(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Validate each row against named rules. A rule that evaluates to null fails.

    Adds ``failed_rules`` (sorted rule names) and ``accepted`` (true if no rule failed).
    """
    checks = {name: rules[name].eqNullSafe(True) for name in sorted(rules)}
    # Unlike array_compact, array_remove supports whole-stage codegen.
    names = F.array(
        *[F.when(passed, "").otherwise(name) for name, passed in checks.items()]
    )
    return df.withColumns(
        {
            "failed_rules": F.array_remove(names, ""),
            "accepted": reduce(and_, checks.values()),
        }
    )


def row_checksum(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash. ``xxhash64`` skips nulls, so null flags are hashed as well."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def audit_keys(
    df: DataFrame, keys: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Return a single-row summary of completeness and key uniqueness violations.

    ``incomplete_rows`` have a null key or required value, ``repeated_rows`` are those after the
    first for each key, and ``conflicting_keys`` have rows that differ. Checksums are shuffled
    instead of full rows.
    """
    checksum = row_checksum(df.columns)
    key_stats = df.groupBy(*keys).agg(
        F.count("*").alias("_rows"),
        F.count_if(reduce(or_, map(F.isnull, [*keys, *required_cols]))).alias(
            "_incomplete"
        ),
        (F.min(checksum) < F.max(checksum)).alias("_conflicts"),
    )
    return key_stats.agg(
        total("_rows").alias("row_count"),
        total("_incomplete").alias("incomplete_rows"),
        total(F.col("_rows") - 1).alias("repeated_rows"),
        F.count_if("_conflicts").alias("conflicting_keys"),
    )


def find_orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return child rows whose non-null foreign key has no matching parent.

    Only distinct keys are joined to the parent. The orphan keys, usually few, then filter the rows.
    """
    non_null = child.dropna(subset=list(keys)).withColumn("_key", F.struct(*keys))
    orphan_keys = non_null.select(*keys).distinct().join(parent, list(keys), "anti")
    orphan_keys = materialize(orphan_keys.select(F.struct(*keys).alias("_key")))
    return join_lookup(non_null, orphan_keys, "_key", salt_by="*", how="semi").drop(
        "_key"
    )


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per column with its row, null and exact distinct counts, min and max."""
    columns = columns or df.columns
    stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.min(name).cast("string").alias("min_value"),
            F.max(name).cast("string").alias("max_value"),
        )
        for name in columns
    ]
    distinct_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_distinct(name).alias("distinct_count"),
        )
        for name in columns
    ]
    # Aggregate separately to avoid shuffling all the other statistics with every distinct value.
    summaries = [
        df.select(F.inline(F.array(*structs))) for structs in (stats, distinct_counts)
    ]
    return (
        summaries[0]
        .join(summaries[1], "column_name")
        .select(
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            "min_value",
            "max_value",
        )
    )


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    tolerance: Decimal | int = 0,
) -> DataFrame:
    """Compare two tables' totals per key, treating null keys as equal.

    Returns ``left_<measure>``, ``right_<measure>`` and an ``outcome`` of ``left_only``,
    ``right_only``, ``match`` or ``mismatch``. A null total never matches.
    """

    def prefix_measures(df: DataFrame, side: str) -> DataFrame:
        renamed = [F.col(measure).alias(f"{side}_{measure}") for measure in measures]
        return df.select(*keys, F.lit(1).alias(f"_{side}_rows"), *renamed)

    combined = prefix_measures(left, "left").unionByName(
        prefix_measures(right, "right"), allowMissingColumns=True
    )
    totals = combined.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in combined.columns if name not in keys]
    )
    is_match = F.lit(True)
    for measure in measures:
        is_match &= (
            F.abs(F.col(f"left_{measure}") - F.col(f"right_{measure}")) <= tolerance
        )
    outcome = (
        F.when(F.col("_right_rows").isNull(), "left_only")
        .when(F.col("_left_rows").isNull(), "right_only")
        .when(is_match, "match")
        .otherwise("mismatch")
    )
    return totals.withColumn("outcome", outcome).drop("_left_rows", "_right_rows")
