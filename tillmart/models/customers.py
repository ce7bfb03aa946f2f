"""Customer segmentation and repurchase prediction."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    count_if,
    datediff,
    greatest,
    lit,
    log1p,
    stack,
    stddev_pop,
    when,
)

from tillmart.operators.series import span
from tillmart.reports.customers import buying_measures
from tillmart.reports.sales import OperationalSales
from tillmart.sources.scratch import materialize

_RECENT_DAYS = (90, 180, 365)


def cluster_customers(
    sales: OperationalSales, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each buyer a ``cluster_id`` using k-means on recency, frequency and monetary value (RFM).

    Features are log-transformed and standardized so that neither their scale nor a few very large customers
    dominate the clustering.
    """
    rfm = buying_measures(sales)
    log_cols = [
        log1p(greatest(name, lit(0)))
        for name in ("recency_days", "order_count", "total_sales")
    ]
    count, *moments = rfm.agg(
        F.count("*"), *(array(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    if count < 2:
        return rfm.withColumn("cluster_id", lit(0))
    scaled_cols = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, moments)
    ]
    features = rfm.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster_id"
    ).fit(features)
    return model.transform(features).drop("features")


def predict_repurchase(
    orders: DataFrame, customers: DataFrame, horizon_days: int = 180
) -> DataFrame:
    """Predict each customer's repurchase ``probability`` as of a cutoff ``horizon_days`` before the latest order.

    A logistic regression is trained on features as of ``horizon_days`` before the cutoff, with labels observed up to
    the cutoff. Later orders are used only for ``ordered_again``, the holdout label for evaluating the model.
    """
    daily_orders = orders.groupBy("id_cliente", "order_date").agg(
        F.count("*").alias("orders")
    )
    daily_orders = materialize(
        daily_orders.join(customers.select("id_cliente", "customer_id"), "id_cliente")
    )
    _, latest_date = span(daily_orders, "order_date")
    as_of_dates = stack(
        lit(2),
        lit(True),
        latest_date - 2 * horizon_days,
        lit(False),
        latest_date - horizon_days,
    )
    features = materialize(
        _build_customer_features(
            daily_orders.select("*", as_of_dates.alias("for_training", "seen_on")),
            horizon_days,
        )
    )

    feature_cols = (
        "order_count",
        "recency_days",
        "tenure_days",
        *(f"orders_{days}" for days in _RECENT_DAYS),
    )
    features = features.withColumn(
        "features", array_to_vector(array(*map(log1p, feature_cols)))
    )
    training_set = features.filter("for_training").withColumn(
        "label", F.col("ordered_again").cast("double")
    )
    scoring_set = features.filter("NOT for_training")

    example_count, positive_count = training_set.agg(
        F.count("*"), count_if("ordered_again")
    ).first()
    if 0 < positive_count < example_count:
        scoring_set = (
            LogisticRegression(regParam=0.01, tol=1e-4)
            .fit(training_set)
            .transform(scoring_set)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = lit((positive_count + 1) / (example_count + 2))
    output_cols = ("customer_id", "order_count", "recency_days", "ordered_again")
    return scoring_set.select(*output_cols, probability.alias("probability"))


def _build_customer_features(daily_orders: DataFrame, horizon_days: int) -> DataFrame:
    """Compute each customer's features as of ``seen_on`` and whether they ordered again within ``horizon_days``."""
    age_days = datediff("seen_on", "order_date")

    def count_recent_orders(days: int) -> Column:
        return F.sum(
            when(age_days.between(0, days - 1), F.col("orders")).otherwise(0)
        ).alias(f"orders_{days}")

    return (
        daily_orders.groupBy("for_training", "id_cliente", "customer_id")
        .agg(
            F.sum(when(age_days >= 0, F.col("orders"))).alias("order_count"),
            F.min(when(age_days >= 0, age_days)).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            *map(count_recent_orders, _RECENT_DAYS),
            bool_or(age_days.between(-horizon_days, -1)).alias("ordered_again"),
        )
        .filter("order_count > 0")
    )
