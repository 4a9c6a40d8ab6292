"""Predict customer lapse (churn)."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.plans.learning import regression
from shopmart.plans.shop import Shop
from shopmart.sources.warehouse import Warehouse

MODEL_NAME = "lapse_model"
_RECENT_DAYS = (90, 180, 365)


def _build_customer_snapshots(
    orders: DataFrame, cutoffs: list[Column], months: int
) -> DataFrame:
    """Build customer features as of each cutoff, with a lapse label for the next ``months``."""
    order_age = F.datediff("cutoff", "order_date")
    prior_order_age = F.when(order_age > 0, order_age)
    is_in_label_window = (order_age <= 0) & (
        F.col("order_date") < F.add_months("cutoff", months)
    )
    orders_by_cutoff = orders.where(F.col("customer_id").isNotNull()).withColumn(
        "cutoff", F.explode(F.array(*cutoffs))
    )
    snapshots = orders_by_cutoff.groupBy("customer_id", "cutoff").agg(
        F.count(prior_order_age).alias("order_count"),
        F.min(prior_order_age).alias("recency_days"),
        F.max(prior_order_age).alias("tenure_days"),
        *[
            F.count_if(prior_order_age <= days).alias(f"orders_{days}d")
            for days in _RECENT_DAYS
        ],
        (~F.bool_or(is_in_label_window)).alias("lapsed"),
    )
    return snapshots.where(F.col("order_count") > 0)


def _feature_columns() -> list[Column]:
    count_columns = [
        "order_count",
        "recency_days",
        "tenure_days",
        *[f"orders_{days}d" for days in _RECENT_DAYS],
    ]
    inactivity_ratio = F.col("recency_days") / F.col("tenure_days")
    estimated_missed_orders = inactivity_ratio * (F.col("order_count") - 1)
    return [
        *map(F.log1p, count_columns),
        inactivity_ratio,
        F.log1p(estimated_missed_orders),
    ]


def predict_lapse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = date(2024, 7, 1),
    months: int = 6,
    grid_step: float = regression.GRID_STEP,
) -> DataFrame:
    """Predict each customer's probability of placing no order in the ``months`` from ``as_of``.

    The model is trained on the two preceding periods of that length, whose labels are known by
    ``as_of``. It is saved, and customers are scored with the saved model. ``lapsed`` is the
    outcome observed in the available orders, included for evaluation. For training, features are
    rounded to multiples of ``grid_step``.
    """
    orders = Shop(spark, source_dir).orders()
    warehouse = Warehouse(spark, warehouse_dir)
    training_cutoffs = [
        F.add_months(F.lit(as_of), -periods * months) for periods in (1, 2)
    ]
    examples = _build_customer_snapshots(
        orders.where(F.col("order_date") < as_of), training_cutoffs, months
    )
    regression.train_model(
        warehouse, MODEL_NAME, examples, _feature_columns(), "lapsed", grid_step
    )
    return _build_customer_snapshots(orders, [F.lit(as_of)], months).select(
        "customer_id",
        "order_count",
        "recency_days",
        "lapsed",
        regression.predict_probability(warehouse, MODEL_NAME, _feature_columns()).alias(
            "lapse_probability"
        ),
    )


JOBS = (predict_lapse,)
