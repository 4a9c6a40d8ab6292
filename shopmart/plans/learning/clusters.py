"""Customer segmentation with k-means."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shopmart.concurrency import run_concurrently
from shopmart.functions.money import as_doubles
from shopmart.plans.customers.value import RFM_COLUMNS, compute_rfm_measures
from shopmart.plans.shop import Shop
from shopmart.scratch import materialize
from shopmart.sources.tables import literal_rows
from shopmart.sources.warehouse import Warehouse

CLUSTERS_TABLE = "customer_clusters"
_CLUSTER_SCHEMA = (
    "cluster_no int, centre array<double>, mean array<double>, stddev array<double>"
)


def _log_rfm_features() -> list[Column]:
    return [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]


def _standardize_features(mean: list[float], stddev: list[float]) -> list[Column]:
    return [
        (x - m) / s if s else F.lit(0.0)
        for x, m, s in zip(_log_rfm_features(), mean, stddev)
    ]


def _aggregate_grid_cells(
    customers: DataFrame, features: list[Column], grid_step: float
) -> DataFrame:
    """Bin customers on a grid and return each cell's centroid and count, to cut training cost."""
    cells = customers.groupBy(*[F.rint(x / grid_step) for x in features])
    centroid = array_to_vector(F.array(*map(F.avg, features))).alias("features")
    return materialize(
        cells.agg(centroid, F.count("*").alias("count")).select("features", "count")
    )


def _fit_clusters(
    measures: DataFrame, clusters: int, seed: int, starts: int, grid_step: float
) -> list[tuple]:
    """Fit k-means ``starts`` times and return one row per cluster of the lowest-cost model."""
    moments = [
        F.array(*map(moment, _log_rfm_features())) for moment in (F.avg, F.stddev_pop)
    ]
    customer_count, mean, stddev = measures.agg(F.count("*"), *moments).first()
    if not customer_count:
        return []
    points = _aggregate_grid_cells(
        measures, _standardize_features(mean, stddev), grid_step
    )
    # The block solver fails if there are fewer distinct points than clusters.
    estimators = [
        KMeans(
            k=clusters,
            seed=seed + i,
            weightCol="count",
            solver="row",
            maxIter=50,
            tol=0.01,
        )
        for i in range(starts)
    ]
    models = run_concurrently(
        measures.sparkSession,
        *[partial(estimator.fit, points) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    # Sort by monetary value so that cluster numbers are comparable across runs.
    centroids = sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()),
        key=lambda c: c[-1],
    )
    return [
        (cluster_no, centroid, mean, stddev)
        for cluster_no, centroid in enumerate(centroids)
    ]


def nearest_cluster(clusters: list[Row]) -> Column:
    """Return the ``cluster_no`` of the centroid nearest to each row's scaled RFM features."""

    def squared_distance(cluster: Row) -> Column:
        features = _standardize_features(cluster.mean, cluster.stddev)
        return sum((x - c) ** 2 for x, c in zip(features, cluster.centre))

    if not clusters:
        return F.lit(None).cast("int")
    candidates = [
        F.struct(
            squared_distance(cluster).alias("distance"),
            F.lit(cluster.cluster_no).alias("no"),
        )
        for cluster in clusters
    ]
    return F.array_min(F.array(*candidates))["no"]


def cluster_customers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = date(2024, 12, 1),
    clusters: int = 5,
    seed: int = 1,
    starts: int = 3,
    grid_step: float = 1 / 16,
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value; cluster 0 has the lowest spend.

    Features are log-transformed and standardized. K-means can converge to a poor local optimum,
    so it is run with several seeds. Scaling parameters and centroids are stored in
    ``customer_clusters``. Training uses the means of grid cells ``grid_step`` standard deviations
    wide, weighted by customer count.
    """
    measures = compute_rfm_measures(Shop(spark, source_dir).order_sales(), as_of)
    measures = materialize(measures.withColumns(as_doubles("monetary")))
    warehouse = Warehouse(spark, warehouse_dir)
    cluster_rows = _fit_clusters(measures, clusters, seed, starts, grid_step)
    warehouse.replace(
        CLUSTERS_TABLE, literal_rows(spark, cluster_rows, _CLUSTER_SCHEMA)
    )
    warehouse.publish(clusters_as_of=as_of.isoformat())
    return measures.withColumn(
        "cluster_no", nearest_cluster(warehouse.read(CLUSTERS_TABLE).collect())
    )


JOBS = (cluster_customers,)
