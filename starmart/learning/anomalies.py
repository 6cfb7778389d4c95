"""Anomaly detection for sales lines that pass all validation rules."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import or_zero, ratio
from starmart.operators.joins import lookup_join
from starmart.plans.marts import open_mart
from starmart.session import run_concurrently
from starmart.storage.scratch import materialize

OUTPUT_COLUMNS = (
    "order_id",
    "customer_key",
    "product_key",
    "order_date",
    "quantity",
    "unit_price",
    "sales_amount",
    "unit_cost",
    "days_to_ship",
)

# Maps each peer group's grouping keys to the features compared within that group.
PEER_GROUP_FEATURES = {
    ("product_key",): ("price",),
    ("subcategory", "region"): ("quantity", "margin", "lead_time"),
}
ANOMALY_FEATURES = tuple(
    feature for features in PEER_GROUP_FEATURES.values() for feature in features
)

# Keeps each standard deviation at about 10% or more, so a few cents off a fixed price isn't an outlier.
MIN_VARIANCE = 0.01


def flag_unusual_sales(
    spark: SparkSession, source: str, min_score: float = 6.0
) -> DataFrame:
    """Flag sales lines with an anomalous price, quantity, margin, lead time or combination of these.

    ``anomaly_score`` is the line's distance from its peer group medians, in standard deviations.
    ``main_reason`` is the feature with the largest standardised deviation.
    """
    sales_df = open_mart(spark, source).sales(*OUTPUT_COLUMNS, "subcategory", "region")
    return (
        with_anomaly_scores(sales_df)
        .filter(F.col("anomaly_score") >= min_score)
        .drop("subcategory", "region")
    )


def with_anomaly_scores(sales_df: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` and ``main_reason``.

    Each feature is compared with its peer group median, which is robust to outliers. The score is
    the Mahalanobis distance of those deviations, so it accounts for correlation: a low margin is
    expected with a low price but anomalous with a high one.
    """
    deviations_df = _with_peer_deviations(sales_df)
    deviation_cols = [F.col(f"{feature}_gap") for feature in ANOMALY_FEATURES]
    moments = deviations_df.agg(
        *(
            or_zero(F.avg(left * right))
            for left in deviation_cols
            for right in deviation_cols
        )
    ).first()
    covariance = np.reshape(
        moments, (len(ANOMALY_FEATURES), len(ANOMALY_FEATURES))
    ) + MIN_VARIANCE * np.eye(len(ANOMALY_FEATURES))

    whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    whitened_cols = [
        sum(weight * column for weight, column in zip(weights, deviation_cols))
        for weights in whitening_matrix
    ]
    z_scores = [
        F.struct((F.abs(column) / stddev).alias("size"), F.lit(feature).alias("aspect"))
        for feature, column, stddev in zip(
            ANOMALY_FEATURES, deviation_cols, np.sqrt(covariance.diagonal()).tolist()
        )
    ]
    return deviations_df.select(
        *sales_df.columns,
        F.sqrt(sum(component**2 for component in whitened_cols)).alias("anomaly_score"),
        F.greatest(*z_scores)["aspect"].alias("main_reason"),
    )


def _with_peer_deviations(sales_df: DataFrame) -> DataFrame:
    """Add ``<feature>_gap``, the log-scale deviation from the peer group median, or 0 if unknown."""
    unit_revenue = ratio(F.col("sales_amount"), F.col("quantity"))
    log_features = {
        "price_gap": _signed_log("unit_price"),
        "quantity_gap": _signed_log(F.abs(F.col("quantity").cast("double"))),
        "margin_gap": F.when(
            F.col("unit_cost") > 0, _signed_log(unit_revenue) - _signed_log("unit_cost")
        ),
        "lead_time_gap": _signed_log("days_to_ship"),
    }
    features_df = materialize(sales_df.withColumns(log_features))

    def compute_medians(keys: tuple[str, ...]) -> DataFrame:
        median_aggs = (
            F.percentile_approx(f"{feature}_gap", 0.5, 100).alias(f"usual_{feature}")
            for feature in PEER_GROUP_FEATURES[keys]
        )
        return materialize(features_df.groupBy(*keys).agg(*median_aggs))

    joined_df = features_df
    for keys, medians_df in zip(
        PEER_GROUP_FEATURES,
        run_concurrently(
            sales_df.sparkSession,
            *(partial(compute_medians, keys) for keys in PEER_GROUP_FEATURES),
        ),
    ):
        joined_df = lookup_join(joined_df, medians_df, keys, keys_from=features_df)
    return joined_df.withColumns(
        {
            f"{name}_gap": or_zero(F.col(f"{name}_gap") - F.col(f"usual_{name}"))
            for name in ANOMALY_FEATURES
        }
    )


def _signed_log(value: Column | str) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))
