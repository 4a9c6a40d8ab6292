"""Predict customer spend as expected order count times typical order value."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.money import safe_divide, total
from shopmart.plans.learning import regression
from shopmart.plans.shop import Shop
from shopmart.scratch import materialize
from shopmart.sources.warehouse import Warehouse

MODEL = "order_rate_model"
PREDICTIONS = "predicted_spend"
_HALF_LIFE_DAYS = 180
# Smoothing weight: at this many orders, the customer and global means are weighted equally.
_PRIOR_ORDERS = 5
# Cap orders at this multiple of the global mean when estimating a customer's typical order value.
_ORDER_CAP_FACTOR = 5


def _build_customer_snapshots(
    orders: DataFrame, cutoff: Column, days: int
) -> DataFrame:
    """Build features as of ``cutoff`` and subsequent outcomes for customers with prior orders."""
    age_days = F.datediff(cutoff, "order_date")
    past_age_days = F.when(age_days > 0, age_days)
    in_horizon = age_days.between(1 - days, 0)
    snapshots = orders.groupBy("customer_id").agg(
        F.count(past_age_days).alias("order_count"),
        F.min(past_age_days).alias("recency_days"),
        F.max(past_age_days).alias("tenure_days"),
        (1 + F.sum(F.pow(0.5, past_age_days / _HALF_LIFE_DAYS))).alias("activity"),
        total("usual_value", where=age_days > 0).alias("usual_values"),
        F.count_if(in_horizon).alias("orders_ahead"),
        total("net_sales", where=past_age_days <= days)
        .cast("double")
        .alias("baseline_sales"),
        total("net_sales", where=in_horizon).cast("double").alias("actual_sales"),
    )
    return snapshots.where(F.col("order_count") > 0)


def _feature_columns() -> list[Column]:
    inactivity_ratio = F.col("recency_days") / F.col("tenure_days")
    missed_orders = inactivity_ratio * (F.col("order_count") - 1)
    count_features = [
        "activity",
        "order_count",
        "recency_days",
        "tenure_days",
        missed_orders,
    ]
    return [*map(F.log1p, count_features), inactivity_ratio]


def predict_customer_spend(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = date(2024, 7, 1),
    days: int = 184,
    grid_step: float = regression.GRID_STEP,
) -> DataFrame:
    """Forecast net sales per customer for ``days`` from ``as_of`` and write ``predicted_spend``.

    The order count model is trained on the same season of an earlier year. The target is
    normalized by each customer's recent activity so that large accounts do not dominate the fit.
    The output also includes actual spend and a naive baseline: spend over the preceding period of
    equal length. For training, features are rounded to multiples of ``grid_step``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    cutoff = F.lit(as_of)
    orders = Shop(spark, source_dir).order_sales().dropna(subset="customer_id")
    orders = materialize(orders.select("customer_id", "order_date", "net_sales"))
    is_past = F.col("order_date") < cutoff
    value = F.greatest(F.col("net_sales"), F.lit(0.0))
    (mean,) = orders.where(is_past).agg(F.zeroifnull(F.avg(value))).first()
    orders = orders.withColumn(
        "usual_value", F.least(value, F.lit(_ORDER_CAP_FACTOR * mean))
    )
    (capped_mean,) = (
        orders.where(is_past).agg(F.zeroifnull(F.avg("usual_value"))).first()
    )

    training_cutoff = F.add_months(cutoff, -12 * (days // 366 + 1))
    train_df = _build_customer_snapshots(orders.where(is_past), training_cutoff, days)
    train_df = train_df.withColumn("rate", F.col("orders_ahead") / F.col("activity"))
    regression.train_model(
        warehouse, MODEL, train_df, _feature_columns(), "rate", grid_step, "poisson"
    )

    expected_orders = F.col("activity") * F.exp(
        regression.linear_score(warehouse, MODEL, _feature_columns())
    )
    smoothed_value = (F.col("usual_values") + _PRIOR_ORDERS * capped_mean) / (
        F.col("order_count") + _PRIOR_ORDERS
    )
    # Scale all customers by the same factor to correct the downward bias from capping outliers.
    order_value = smoothed_value * F.zeroifnull(
        safe_divide(F.lit(mean), F.lit(capped_mean))
    )
    predictions = _build_customer_snapshots(orders, cutoff, days).select(
        "customer_id",
        "order_count",
        "baseline_sales",
        "actual_sales",
        (expected_orders * order_value).alias("predicted_sales"),
    )
    warehouse.replace(PREDICTIONS, predictions)
    warehouse.publish(spend_as_of=as_of.isoformat())
    return warehouse.read(PREDICTIONS)


JOBS = (predict_customer_spend,)
