"""Slice, dice and drill-down queries over a star schema."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.concurrency import run_concurrently
from shopmart.functions import ColumnOrName, as_column
from shopmart.operators.partitioning import spread, estimate_partition_count
from shopmart.operators.skew import join_lookup, salted_partial_sums


@dataclass(frozen=True)
class AdditiveMeasure:
    """A measure that sums a per-row ``value``. ``total`` must also accept partial sums."""

    value: ColumnOrName
    total: Callable[[ColumnOrName], Column] = F.sum


@dataclass(frozen=True)
class DistinctCountMeasure:
    """A distinct count of ``key``. All such keys in a star schema must have the same data type."""

    key: str


Measure = Column | AdditiveMeasure | DistinctCountMeasure


@dataclass(frozen=True)
class StarSchema:
    """A fact table, its dimension tables indexed by join key, and its measures.

    Hot keys are salted by ``row_id``, which defaults to all columns. ``keys_like`` optionally maps
    a key to a table with the same hot keys that is cheaper to read than the fact table.
    ``arrange`` optionally repartitions the joined and filtered rows before aggregation.

    A measure may be any aggregate. If a query uses only :class:`AdditiveMeasure` and
    :class:`DistinctCountMeasure`, the fact table's ``row_count`` is used to bound task sizes
    for the distinct counts.
    """

    fact: DataFrame
    dimensions: Mapping[str, DataFrame]
    measures: Mapping[str, Measure]
    row_id: str = "*"
    keys_like: Mapping[str, DataFrame] = field(default_factory=dict)
    arrange: Callable[[DataFrame], DataFrame] | None = None
    row_count: int | None = None

    @property
    def attributes(self) -> set[str]:
        """The column names that a query may group or filter by."""
        tables = [self.fact, *self.dimensions.values()]
        return {name for table in tables for name in table.columns}


def normalize_filter_values(value: Any) -> list:
    """Convert a single filter value or a collection of values to a list."""
    return list(value) if isinstance(value, (list, tuple, set)) else [value]


def build_filter_condition(
    name: str, filter_spec: Callable[[Column], Column] | Any
) -> Column:
    """Build the predicate for one entry of a query's ``where`` mapping."""
    column = F.col(name)
    if callable(filter_spec):
        return filter_spec(column)
    values = normalize_filter_values(filter_spec)
    return (
        column.isin(values) | column.isNull() if None in values else column.isin(values)
    )


def _with_attributes(star: StarSchema, attributes: set[str]) -> DataFrame:
    """Join each missing attribute to the fact table from the first dimension that has it."""
    df, missing, lookups = star.fact, attributes - set(star.fact.columns), {}
    for key, dimension in star.dimensions.items():
        if dim_cols := [name for name in dimension.columns if name in missing]:
            lookups[key], missing = dimension.select(key, *dim_cols), missing - set(
                dim_cols
            )
    counts = run_concurrently(
        df.sparkSession, *[lookup.count for lookup in lookups.values()]
    )
    for (key, lookup), count in zip(lookups.items(), counts):
        keys_like = star.keys_like.get(key, star.fact)
        df = join_lookup(
            df, lookup, key, star.row_id, keys_like=keys_like, row_count=count
        )
    return df


def _aggregate(measure: Measure) -> Column:
    if isinstance(measure, DistinctCountMeasure):
        return F.count_distinct(measure.key)
    return (
        measure.total(measure.value)
        if isinstance(measure, AdditiveMeasure)
        else measure
    )


def _aggregate_by_distinct_key(
    star: StarSchema,
    df: DataFrame,
    by: Sequence[str],
    keys: list[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group, ``_kind`` (the key's index in ``keys``) and distinct ``_key``.

    Only rows with ``_kind == 0`` hold the sums of ``values``, to avoid double counting.
    """
    exploded = df.select("*", F.posexplode(F.array(*keys)).alias("_kind", "_key"))
    sum_inputs = {
        name: F.when(F.col("_kind") == 0, value) for name, value in values.items()
    }
    # agg() requires at least one expression.
    sum_inputs = sum_inputs or {"_rows": F.lit(1)}
    keys_like = [
        star.keys_like.get(key, star.fact).select(key).toDF("_key") for key in keys
    ]
    keys_like = reduce(lambda a, b: a.union(b), keys_like)
    partial_sums = salted_partial_sums(
        exploded, "_key", [*by, "_kind"], sum_inputs, star.row_id, keys_like
    )
    grain = [*by, "_kind", "_key"]
    sum_exprs = [F.sum(name).alias(name) for name in sum_inputs]
    return spread(partial_sums, grain, star.row_count).groupBy(*grain).agg(*sum_exprs)


def _aggregate_measures(
    star: StarSchema, df: DataFrame, by: Sequence[str], names: Sequence[str]
) -> DataFrame:
    measures = {name: star.measures[name] for name in names}
    keys = {
        name: measure.key
        for name, measure in measures.items()
        if isinstance(measure, DistinctCountMeasure)
    }
    additive = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, AdditiveMeasure)
    }
    if (
        keys
        and {*keys, *additive} == set(names)
        and estimate_partition_count(df.sparkSession, star.row_count)
    ):
        values = {
            f"_sum_{name}": as_column(measure.value)
            for name, measure in additive.items()
        }
        df = _aggregate_by_distinct_key(star, df, by, list(keys.values()), values)
        agg_exprs = {
            name: measure.total(f"_sum_{name}") for name, measure in additive.items()
        }
        for key_index, name in enumerate(keys):
            agg_exprs[name] = F.count(
                F.when(F.col("_kind") == key_index, F.col("_key"))
            )
    else:
        agg_exprs = {name: _aggregate(measure) for name, measure in measures.items()}
    return df.groupBy(*by).agg(*[agg_exprs[name].alias(name) for name in names])


def query_star(
    star: StarSchema,
    by: Sequence[str],
    measures: Sequence[str],
    where: Mapping[str, Any] | None = None,
    having: Column | str | None = None,
) -> DataFrame:
    """Aggregate the fact table, joining only the dimensions that the query references.

    ``where`` filters rows: it maps each attribute to a value, a list of values, or a function
    that builds a predicate from the column. ``having`` filters the groups by their measures.
    """
    where = where or {}
    attributes = {*by, *where}
    if unknown := (attributes - star.attributes) | (set(measures) - set(star.measures)):
        raise ValueError(
            f"The star has no attribute or measure named {sorted(unknown)}"
        )
    df = _with_attributes(star, attributes)
    for name, filter_spec in where.items():
        df = df.where(build_filter_condition(name, filter_spec))
    if star.arrange:
        df = star.arrange(df)
    aggregated = _aggregate_measures(star, df, by, measures)
    return aggregated if having is None else aggregated.where(having)
