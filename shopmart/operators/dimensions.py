"""Dimension tables with an Unknown member, and foreign key resolution for fact tables."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopmart.operators.joins import fits_broadcast
from shopmart.operators.skew import join_lookup
from shopmart.scratch import materialize
from shopmart.sources.tables import literal_rows

UNKNOWN_KEY = -1
UNKNOWN = "Unknown"


def add_unknown_member(
    dimension: DataFrame, key: str, overrides: Mapping[str, Any] | None = None
) -> DataFrame:
    """Add the Unknown member that unmatched facts reference, replacing any row with its key.

    String columns default to ``Unknown`` and other attributes to null, unless set in ``overrides``.
    """
    string_defaults = {
        f.name: UNKNOWN for f in dimension.schema if isinstance(f.dataType, StringType)
    }
    member = {**string_defaults, key: UNKNOWN_KEY, **(overrides or {})}
    row = [member.get(name) for name in dimension.columns]
    unknown = literal_rows(dimension.sparkSession, [row], dimension.schema)
    return dimension.where(F.col(key) != UNKNOWN_KEY).unionByName(unknown)


def enrich_with_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join ``lookup``, which is unique by ``key``, filling its null strings with ``Unknown``."""
    lookup_columns = [name for name in lookup.columns if name != key]
    return df.join(lookup, key, "left").fillna(UNKNOWN, lookup_columns)


def build_dimension(
    base: DataFrame,
    lookups: Mapping[str, DataFrame],
    key: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Denormalize ``lookups``, keyed by join column, into a dimension with an Unknown member."""
    for join_column, lookup in lookups.items():
        base = enrich_with_lookup(base, lookup, join_column)
    return add_unknown_member(base.select(key, *attributes), key)


def resolve_foreign_key(
    fact: DataFrame,
    dimension: DataFrame,
    key: str,
    row_id_col: str,
    all_keys: DataFrame | None = None,
) -> DataFrame:
    """Map the fact's foreign ``key`` to the Unknown member where it has no match in the dimension.

    A small dimension is broadcast. A large one is anti-joined against the fact's distinct keys to
    find orphans. The fact is joined only to those, so it is shuffled only if there are many, in
    which case hot keys are salted by ``row_id_col``. ``all_keys`` is an optional table that
    contains a superset of the fact's keys and is cheaper to scan.
    """
    dimension_keys = dimension.select(key)
    all_keys = fact if all_keys is None else all_keys
    if fits_broadcast(dimension_keys.count()):
        joined = fact.join(
            F.broadcast(dimension_keys.withColumn("_found", F.lit(True))), key, "left"
        )
        is_known = F.col("_found")
    else:
        orphans = materialize(
            all_keys.select(key).dropna().distinct().join(dimension_keys, key, "anti")
        )
        orphans = orphans.withColumn("_found", F.lit(True))
        joined = join_lookup(fact, orphans, key, salt_by=row_id_col, keys_like=all_keys)
        is_known = F.isnull("_found")
    resolved_key = F.coalesce(F.when(is_known, F.col(key)), F.lit(UNKNOWN_KEY))
    return joined.withColumn(key, resolved_key).select(fact.columns)
