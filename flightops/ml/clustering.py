"""Cluster routes by their delay causes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.functions.aggregates import all_not_null, row_sum, total
from flightops.schemas import DELAY_CAUSE_COLUMNS
from flightops.session import checkpoint

CAUSE_SHARE_COLUMNS = {
    column: f"{cause.lower().replace(' ', '_')}_share"
    for cause, column in DELAY_CAUSE_COLUMNS.items()
}


def route_cause_shares(flights: DataFrame) -> DataFrame:
    """Return each cause's share of delay minutes per route, excluding routes with no delay minutes."""
    minutes_by_route = (
        flights.filter(all_not_null("origin", "dest"))
        .groupBy("origin", "dest")
        .agg(
            *(
                total(F.when(F.col(column) > 0, F.col(column))).alias(column)
                for column in CAUSE_SHARE_COLUMNS
            )
        )
    )
    total_minutes = row_sum(CAUSE_SHARE_COLUMNS)
    shares = [
        (F.col(column) / total_minutes).alias(share)
        for column, share in CAUSE_SHARE_COLUMNS.items()
    ]
    return minutes_by_route.filter(total_minutes > 0).select("origin", "dest", *shares)


def cluster_routes_by_cause(
    flights: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return ``route_cause_shares`` with a ``cluster`` column from the lowest-cost of ``num_runs`` k-means runs."""
    routes = checkpoint(route_cause_shares(flights))
    # MLlib fails if k exceeds the number of distinct points.
    num_clusters = (
        routes.select(*CAUSE_SHARE_COLUMNS.values())
        .distinct()
        .limit(num_clusters)
        .count()
    )
    if num_clusters < 2:
        return routes.withColumn("cluster", F.lit(0))
    features_df = VectorAssembler(
        inputCols=list(CAUSE_SHARE_COLUMNS.values()), outputCol="features"
    ).transform(routes)
    estimators = [
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster")
        for seed in range(num_runs)
    ]
    with ThreadPoolExecutor(num_runs) as pool:
        models = pool.map(lambda estimator: estimator.fit(features_df), estimators)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
