"""Predict the probability that a new order line ships after its due date."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import DateRange
from starmart.plans.marts import open_mart
from starmart.session import create_literal_df
from starmart.storage.scratch import materialize

CATEGORICAL_FEATURES = ("category", "subcategory", "region", "country")
FEATURES = (*CATEGORICAL_FEATURES, "season", "days_allowed", "log_days_allowed")


def predict_late_shipment(
    spark: SparkSession, source: str, year: int = 2025
) -> DataFrame:
    """Train on the lines ordered before ``year`` and predict the late shipment probability for that year's lines.

    ``is_late`` is the actual label, included for evaluation. The prediction uses only features
    available on the order date.
    """
    output_columns = ("order_id", "product_key", "order_date", "due_date")
    mart = open_mart(spark, source)

    def read_labelled_sales(start_date: date, end_date: date) -> DataFrame:
        sales_df = mart.sales(
            *output_columns,
            *CATEGORICAL_FEATURES,
            "days_to_ship",
            "days_to_due",
            ordered=DateRange(start_date, end_date),
        )
        return sales_df.withColumn(
            "is_late", F.col("days_to_ship") > F.col("days_to_due")
        ).drop("days_to_ship")

    model = fit_late_shipment(read_labelled_sales(date.min, date(year - 1, 12, 31)))
    scored_df = with_late_probability(
        model, read_labelled_sales(date(year, 1, 1), date(year, 12, 31))
    )
    return scored_df.select(*output_columns, "is_late", "late_probability")


def fit_late_shipment(sales_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``is_late`` on product category, destination, order month and days until due.

    Lines with identical features and label are aggregated into one weighted row to keep the training set small.
    Feature hashing handles unseen categorical values without storing a vocabulary.
    """
    weighted_df = (
        _with_features(sales_df)
        .groupBy(*FEATURES, F.col("is_late").cast("double").alias("label"))
        .count()
    )
    # Add one featureless row per class as a prior, in case the history is empty or has only one class.
    prior_df = create_literal_df(
        sales_df.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count bigint"
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=1 << 14
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4
    )
    training_df = materialize(
        weighted_df.unionByName(prior_df, allowMissingColumns=True)
    )
    return Pipeline(stages=[hasher, regression]).fit(training_df)


def with_late_probability(model: PipelineModel, sales_df: DataFrame) -> DataFrame:
    """Add ``late_probability`` to ``sales_df``."""
    scored_df = model.transform(_with_features(sales_df))
    return scored_df.select(
        *sales_df.columns, vector_to_array("probability")[1].alias("late_probability")
    )


def _with_features(sales_df: DataFrame) -> DataFrame:
    days_allowed = F.col("days_to_due")
    return sales_df.withColumns(
        {
            "season": F.month("order_date").cast("string"),
            "days_allowed": days_allowed.cast("string"),
            "log_days_allowed": F.signum(days_allowed) * F.log1p(F.abs(days_allowed)),
        }
    )
