"""Predict the number of days from order to shipment."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    lit,
    lower,
    percentile,
    transform,
)

from tillmart.functions.text import clean_key
from tillmart.operators.series import span
from tillmart.reports.sales import customer_orders
from tillmart.sources.scratch import materialize

_FEATURE_COLUMNS = ("region", "is_weekend", "month")


def predict_shipping_days(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ``predicted_days`` and ``actual_days`` for the latest year's orders, training on earlier years.

    Each ship mode has a baseline plus interaction terms for customer region, weekend and month. The regression is
    fitted to the median of each feature combination, so training needs one pass over the orders and is robust to
    outliers.
    """
    group_columns = ("ship_mode", *_FEATURE_COLUMNS)
    shipments = customer_orders(orders, customers, "year", *group_columns).withColumn(
        "actual_days",
        expr("IF(ship_date >= order_date, datediff(ship_date, order_date), NULL)"),
    )
    histogram = materialize(
        shipments.groupBy("year", *group_columns, "actual_days").count()
    )
    _, latest_year = span(histogram, "year")
    training_df = materialize(
        _with_effects(
            histogram.filter(col("year") < latest_year).filter(
                "actual_days IS NOT NULL"
            )
        )
        .groupBy("effects")
        .agg(
            percentile("actual_days", 0.5, col("count")).alias("label"),
            F.sum("count").alias("orders"),
        )
    )

    scoring_df = shipments.filter(col("year") == latest_year)
    if training_df.isEmpty():
        scoring_df = scoring_df.withColumn("prediction", lit(0.0))
    else:
        # Fit one coefficient per effect. Spark uses the normal equation for few features and iterates for many.
        effect_count = training_df.select(explode("effects")).distinct().count()
        encoder = CountVectorizer(
            inputCol="effects", outputCol="features", vocabSize=effect_count
        )
        regression = LinearRegression(
            weightCol="orders", regParam=0.01, solver="auto", maxIter=500
        )
        scoring_df = (
            Pipeline(stages=[encoder, regression])
            .fit(training_df)
            .transform(_with_effects(scoring_df))
        )
    predicted_days = greatest("prediction", lit(0.0)).alias("predicted_days")
    return scoring_df.select("order_id", "order_date", "actual_days", predicted_days)


def _with_effects(df: DataFrame) -> DataFrame:
    """Add ``effects``, an array of feature tokens normalized so that case and whitespace variants match."""
    interactions = (
        concat_ws("|", "ship_mode", lit(name), col(name).cast("string"))
        for name in _FEATURE_COLUMNS
    )
    effects = array(concat_ws("|", "ship_mode"), *interactions)
    return df.withColumn(
        "effects", transform(effects, lambda effect: lower(clean_key(effect)))
    )
