"""Segment customers by recency, frequency and monetary value (RFM).

K-means needs many iterations and several initializations to find a good clustering. These run on
the non-empty cells of a fine grid, weighted by customer count, so the customer table is scanned
only a few times regardless of its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    datediff,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    var_pop,
    zeroifnull,
)

from salesmart.functions.money import revenue
from salesmart.learning.common import days_before_end
from salesmart.model import CUSTOMER, TIME
from salesmart.session import run_concurrently
from salesmart.sources.scratch import materialize
from salesmart.warehouse import Warehouse

Centroids = list[list[float]]

_RFM_COLUMNS = ("total_sales", "transaction_count", "recency_days")
_N_INITIALIZATIONS = 5

# In standard deviations. The next size is tried if quantization error exceeds 5% of k-means cost.
_GRID_CELL_SIZES = (0.15, 0.01, 1e-4, 1e-9)
_MAX_QUANTIZATION_ERROR_SHARE = 0.05


def customer_segments(warehouse: Warehouse, segments: int = 5) -> DataFrame:
    """Return each buyer's RFM metrics and ``segment``, numbered in ascending order of spending."""
    rfm_metrics = (
        warehouse.attach(warehouse.facts, TIME, "date")
        .groupBy("customer_id")
        .agg(
            datediff(days_before_end(warehouse, 0), F.max("date")).alias(
                "recency_days"
            ),
            count("*").alias("transaction_count"),
            zeroifnull(revenue()).alias("total_sales"),
        )
    )
    customers = materialize(warehouse.attach(rfm_metrics, CUSTOMER))
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    features = _standardize_log_features(customers)
    centroids = sorted(_fit_centroids(customers, features, segments))
    return customers.withColumn("segment", _nearest_centroid_index(features, centroids))


def _standardize_log_features(customers: DataFrame) -> list[Column]:
    logs = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS
    ]
    stats = customers.agg(*(array(avg(log), stddev_pop(log)) for log in logs)).first()
    return [
        (log - mean) / stddev if stddev else lit(0.0)
        for log, (mean, stddev) in zip(logs, stats)
    ]


def _fit_centroids(
    customers: DataFrame, features: Sequence[Column], n_clusters: int
) -> Centroids:
    for cell_size in _GRID_CELL_SIZES:
        cells = materialize(
            customers.groupBy(
                array(*(floor(col / cell_size) for col in features)).alias("cell")
            )
            .agg(
                array_to_vector(array(*(avg(col) for col in features))).alias(
                    "features"
                ),
                count("*").alias("weight"),
                (count("*") * sum(var_pop(col) for col in features)).alias(
                    "hidden_error"
                ),
            )
            .drop("cell")
        )
        n_cells, quantization_error = cells.agg(
            count("*"), F.sum("hidden_error")
        ).first()
        if n_cells <= n_clusters:
            cost = 0.0
            centroids = [cell.features.tolist() for cell in cells.collect()]
        else:
            cost, centroids = _fit_best_kmeans(cells, n_clusters)
        if quantization_error <= _MAX_QUANTIZATION_ERROR_SHARE * cost:
            break
    return centroids


def _fit_best_kmeans(cells: DataFrame, n_clusters: int) -> tuple[float, Centroids]:
    def fit_with_seed(seed: int) -> tuple[float, Centroids]:
        # Each initialization step adds at least one centroid; fitting fails if there are too few.
        kmeans = KMeans(k=n_clusters, initSteps=n_clusters - 1, seed=seed, tol=0.02)
        model = kmeans.setWeightCol("weight").fit(cells)
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    return min(
        run_concurrently(cells.sparkSession, fit_with_seed, range(_N_INITIALIZATIONS))
    )


def _nearest_centroid_index(features: Sequence[Column], centroids: Centroids) -> Column:
    distances = array(
        *(
            sum((col - coord) ** 2 for col, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
