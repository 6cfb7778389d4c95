"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.analytics.customers import summarize_customer_purchases
from starmart.functions.dates import CALENDAR, DateRange
from starmart.sources.extracts import read_sales_lines
from starmart.storage.scratch import materialize

RFM_MEASURES = ("recency_days", "order_count", "sales_amount")

Centroid = Sequence[float]


def segment_customers(
    spark: SparkSession,
    source: str,
    segments: int = 5,
    seed: int = 1,
    calendar: DateRange = CALENDAR,
) -> DataFrame:
    """Cluster customers with purchases using k-means. Segments are numbered in ascending order of spend.

    Measures are log-transformed and standardised so that a few very large accounts don't dominate the result.
    """
    customers_df = materialize(
        summarize_customer_purchases(read_sales_lines(spark, source), calendar).select(
            "customer_key", *RFM_MEASURES
        )
    )
    points_df = with_scaled_features(customers_df, RFM_MEASURES)
    centroids = sorted(
        fit_centroids(points_df, segments, seed), key=lambda centroid: centroid[::-1]
    )
    segment = _nearest_centroid(centroids)["index"] + 1 if centroids else F.lit(1)
    return points_df.select(*customers_df.columns, segment.alias("segment"))


def with_scaled_features(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``point``: the log1p of each measure, scaled to mean 0 and variance 1. Negative measures are clipped to 0."""
    log_cols = [
        F.log1p(F.greatest(F.col(measure).cast("double"), F.lit(0.0)))
        for measure in measures
    ]
    moments = df.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_cols)
    ).first()
    scaled_cols = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_cols, moments)
    ]
    return df.withColumn("point", F.array(*scaled_cols))


def fit_centroids(points_df: DataFrame, num_clusters: int, seed: int) -> list[Centroid]:
    """Fit ``num_clusters`` centroids with non-empty clusters, or fewer if there aren't enough distinct points.

    k-means can leave a cluster empty. Its centroid is replaced by the point farthest from its nearest centroid.
    """
    if points_df.isEmpty():
        return []
    features_df = points_df.select(array_to_vector("point").alias("features"))
    model = KMeans(k=num_clusters, seed=seed, tol=0.01, maxIter=30).fit(features_df)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        assigned_df = points_df.select(
            "point", _nearest_centroid(centroids).alias("nearest")
        )
        farthest_per_cluster = (
            assigned_df.groupBy("nearest.index")
            .agg(F.max(F.struct("nearest.distance", "point")))
            .collect()
        )
        centroids = [centroids[index] for index, _ in sorted(farthest_per_cluster)]
        distance, point = max(farthest for _, farthest in farthest_per_cluster)
        if len(centroids) == num_clusters or distance == 0:
            return centroids
        centroids.append(point)


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    def squared_distance(centroid: Centroid) -> Column:
        diffs = [F.col("point")[axis] - value for axis, value in enumerate(centroid)]
        return sum(diff * diff for diff in diffs)

    candidates = (
        F.struct(
            squared_distance(centroid).alias("distance"), F.lit(index).alias("index")
        )
        for index, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))
