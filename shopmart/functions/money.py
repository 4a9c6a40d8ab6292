"""Exact monetary arithmetic. Amounts are summed as decimals and cast to double only for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmart.functions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(4,2)"


def rate_or_zero(rate: ColumnOrName) -> Column:
    """Return a discount or tax rate, treating null as zero."""
    return F.coalesce(rate, F.lit(0).cast(RATE_TYPE))


def net_amount(gross: ColumnOrName, discount_rate: ColumnOrName) -> Column:
    """Return the unrounded amount after discount and before tax."""
    return as_column(gross) * (1 - rate_or_zero(discount_rate))


def total(values: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``values`` over the rows matching ``where``, returning 0 instead of null."""
    values = as_column(values)
    return F.coalesce(
        F.sum(values if where is None else F.when(where, values)), F.lit(0)
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero or either operand is null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def as_doubles(*column_names: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that casts final decimal totals to double."""
    return {name: F.col(name).cast("double") for name in column_names}
