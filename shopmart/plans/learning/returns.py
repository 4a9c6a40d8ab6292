"""Predict which order lines will be returned."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.money import rate_or_zero, safe_divide
from shopmart.operators.partitioning import spread, estimate_partition_count
from shopmart.operators.skew import join_lookup, salted_partial_sums
from shopmart.plans.learning import regression
from shopmart.plans.shop import Shop
from shopmart.scratch import materialize
from shopmart.sources.warehouse import Warehouse

MODEL = "return_model"
TRACK_RECORDS = "return_track_records"
_ENCODING_KEYS = ("category_id", "product_id", "customer_id")
# Smoothing strength: at this line count, a key's return rate and its prior have equal weight.
_PRIOR_LINES = 20


def _write_return_stats(
    warehouse: Warehouse, examples: DataFrame, line_count: int
) -> None:
    """Write line and return counts per category, product and customer.

    ``kind`` is the index of the key column in ``_ENCODING_KEYS``.
    """
    counts = {"lines": F.lit(1), "returns": F.col("is_returned").cast("int")}
    exploded = examples.select(
        "*", F.posexplode(F.array(*_ENCODING_KEYS)).alias("kind", "key")
    )
    if estimate_partition_count(warehouse.spark, line_count):
        partial_sums = materialize(
            salted_partial_sums(exploded, "key", ["kind"], counts, salt_by="line_id")
        )
        partial_row_count = partial_sums.count()
    else:
        partial_sums = exploded.withColumns(counts)
        partial_row_count = None
    grouped = spread(partial_sums, ["kind", "key"], partial_row_count).groupBy(
        "kind", "key"
    )
    return_stats = grouped.agg(*[F.sum(name).alias(name) for name in counts])
    warehouse.replace(TRACK_RECORDS, return_stats, "kind", partial_row_count)


def _with_return_rates(
    lines: DataFrame, warehouse: Warehouse, leave_own_out: bool
) -> DataFrame:
    """Target-encode category, product and customer as return rates smoothed toward priors.

    Set ``leave_own_out`` for training data: leave-one-out encoding excludes each line from its
    own statistics to prevent target leakage.
    """
    overall_rate = (F.sum("returns") + 1) / (F.sum("lines") + 2)
    overall_rate = F.coalesce(
        warehouse.read(TRACK_RECORDS, [0]).agg(overall_rate).scalar(), F.lit(0.5)
    )
    encoded = lines.withColumn("overall_rate", overall_rate)
    excluded_lines, excluded_returns = (
        (1, F.col("is_returned").cast("int")) if leave_own_out else (0, 0)
    )
    priors = ("overall_rate", "category_id_rate", "overall_rate")
    for kind, (key, prior) in enumerate(zip(_ENCODING_KEYS, priors)):
        return_stats = (
            warehouse.read(TRACK_RECORDS, [kind])
            .drop("kind")
            .withColumnRenamed("key", key)
        )
        smoothed_rate = (
            F.col("returns") - excluded_returns + _PRIOR_LINES * F.col(prior)
        ) / (F.col("lines") - excluded_lines + _PRIOR_LINES)
        encoded = join_lookup(
            encoded, return_stats, key, salt_by="line_id", keys_like=lines
        )
        encoded = encoded.withColumn(
            f"{key}_rate", F.coalesce(smoothed_rate, prior)
        ).drop("lines", "returns")
    return encoded


def _feature_columns() -> list[Column]:
    rates = [F.col(f"{key}_rate") for key in _ENCODING_KEYS]
    return [
        *[F.log(rate / (1 - rate)) for rate in rates],
        F.col("discount"),
        F.log1p("price"),
    ]


def predict_returns(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = date(2024, 7, 1),
    grid_step: float = regression.GRID_STEP,
) -> DataFrame:
    """Predict the return probability of each line ordered on or after ``as_of``.

    Features are the line's price and discount, and the return rates of its category, product and
    customer before ``as_of``. Unseen keys fall back to their priors. The model and return
    statistics are saved, and lines are scored with the saved versions. For training, features
    are rounded to multiples of ``grid_step``.
    """
    shop = Shop(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    unit_price = F.coalesce(
        safe_divide("gross_amount", "quantity"), "list_price", F.lit(0)
    )
    discount = F.least(
        F.greatest(rate_or_zero("discount_rate"), F.lit(0.0)), F.lit(1.0)
    )
    sales = shop.lines_with_product(shop.sales(), "category_id", "list_price").select(
        "line_id",
        "is_returned",
        *_ENCODING_KEYS,
        (F.col("order_date") < as_of).alias("is_history"),
        F.abs(unit_price).alias("price"),
        discount.alias("discount"),
    )
    sales = materialize(sales)

    history = sales.where(F.col("is_history") & F.col("is_returned").isNotNull())
    _write_return_stats(warehouse, history, shop.row_count("order_lines"))
    examples = _with_return_rates(history, warehouse, leave_own_out=True)
    regression.train_model(
        warehouse, MODEL, examples, _feature_columns(), "is_returned", grid_step
    )

    new_lines = _with_return_rates(
        sales.where(~F.col("is_history")), warehouse, leave_own_out=False
    )
    probability = regression.predict_probability(warehouse, MODEL, _feature_columns())
    return new_lines.select(
        "line_id", "is_returned", probability.alias("return_probability")
    )


JOBS = (predict_returns,)
