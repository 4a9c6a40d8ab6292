"""Logistic and Poisson regression on small feature sets, with models saved in the warehouse."""

import uuid
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.scratch import materialize
from shopmart.sources.tables import literal_rows
from shopmart.sources.warehouse import Warehouse

_EXAMPLE_SCHEMA = "features array<double>, label double, weight double"
# Features are log-scaled values and ratios, so a bin width of 1/16 is fine enough for training.
GRID_STEP = 1 / 16


def _bin_examples(
    examples: DataFrame, features: list[Column], label_column: str, grid_step: float
) -> DataFrame:
    """Aggregate examples into weighted feature bins to reduce the cost of each iteration."""
    rounded_features = {
        f"rounded_{i}": F.rint(feature / grid_step) * grid_step
        for i, feature in enumerate(features)
    }
    bins = examples.withColumns(rounded_features).groupBy(*rounded_features)
    bin_stats = bins.agg(
        F.avg(F.col(label_column).cast("double")).alias("mean"),
        F.count("*").alias("rows"),
    )
    return bin_stats.select(F.array(*rounded_features), "mean", "rows")


def train_model(
    warehouse: Warehouse,
    model_name: str,
    examples: DataFrame,
    features: list[Column],
    label_column: str,
    grid_step: float,
    family: Literal["binomial", "poisson"] = "binomial",
) -> None:
    """Fit a GLM on ``label_column`` (a boolean or a rate) and publish it as ``model_name``."""
    # One pseudo-example per outcome keeps the fit defined on empty or single-class training data.
    pseudo_examples = [([0.0] * len(features), outcome, 1.0) for outcome in (0.0, 1.0)]
    training_data = literal_rows(warehouse.spark, pseudo_examples, _EXAMPLE_SCHEMA)
    training_data = training_data.union(
        _bin_examples(examples, features, label_column, grid_step)
    )
    # With so few features, Newton's method needs far fewer iterations than gradient descent.
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=1e-3, tol=1e-3
    )
    model = estimator.fit(
        materialize(training_data.withColumn("features", array_to_vector("features")))
    )

    model_dir = f"_models/{model_name}-{uuid.uuid4().hex}"
    model.save(f"{warehouse.path}/{model_dir}")
    warehouse.publish(**{model_name: model_dir})


def linear_score(
    warehouse: Warehouse, model_name: str, features: list[Column]
) -> Column:
    """Return a saved model's log odds or log rate, using column arithmetic to avoid vectors."""
    model = GeneralizedLinearRegressionModel.load(
        f"{warehouse.path}/{warehouse.progress[model_name]}"
    )
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sum((feature * weight for feature, weight in terms), F.lit(model.intercept))


def predict_probability(
    warehouse: Warehouse, model_name: str, features: list[Column]
) -> Column:
    """Return the probability predicted by a saved logistic regression model."""
    return 1 / (1 + F.exp(-linear_score(warehouse, model_name, features)))
