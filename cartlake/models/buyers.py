"""Spark ML customer models: RFM segmentation and repeat purchase prediction."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_or,
    count,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from cartlake.reports.customers import rfm_measures
from cartlake.reports.grains import filter_dated_orders, filter_known_ids
from cartlake.sources.scratch import materialize, materialize_with_count

_RFM = ("recency_days", "frequency", "monetary")
_LOOKBACK_DAYS = (90, 180, 365)


def segment_buyers(
    orders: DataFrame, as_of_date: dt.date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster buyers by k-means on their standardised log recency, frequency and spend.

    Segments are numbered from 1 by ascending mean spend.
    """
    buyers, buyer_count = materialize_with_count(rfm_measures(orders, as_of_date))
    if buyer_count < 2:
        return buyers.withColumn("segment", lit(1))
    log_rfm = [
        log1p(greatest(F.col(measure).cast("double"), lit(0.0))) for measure in _RFM
    ]
    stats = buyers.agg(*[struct(avg(col), stddev_pop(col)) for col in log_rfm]).first()
    scaled = [
        (col - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for col, (mean, stddev) in zip(log_rfm, stats)
    ]
    features = buyers.withColumn("features", array_to_vector(array(*scaled)))
    clustered = (
        KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.005)
        .fit(features)
        .transform(features)
    )
    mean_spend = (
        clustered.groupBy("prediction").agg(avg("monetary").alias("mean")).collect()
    )
    clusters_by_spend = [
        row.prediction
        for row in sorted(mean_spend, key=lambda row: (row.mean, row.prediction))
    ]
    segment = array_position(lit(clusters_by_spend), F.col("prediction")).cast("int")
    return clustered.select(*buyers.columns, segment.alias("segment"))


def repeat_purchase_scores(
    orders: DataFrame, cutoff: dt.date, horizon_days: int = 90
) -> DataFrame:
    """Return each buyer's ``probability`` of ordering within ``horizon_days`` after ``cutoff``, and the outcome.

    A logistic regression is trained on two earlier snapshots whose labels are known by the cutoff:
    the latest such date, and the cutoff date in a previous year. The latter captures the seasonality
    of the prediction window.
    """
    latest_train_date = cutoff - dt.timedelta(horizon_days)
    seasonal_train_date = cutoff - dt.timedelta(365 * (horizon_days // 365 + 1))
    snapshots = materialize(
        _buyer_snapshots(
            orders, [seasonal_train_date, latest_train_date, cutoff], horizon_days
        )
    )
    recency_years = datediff("as_of", "last_order_date") / 365
    features = [
        recency_years,
        sqrt(recency_years),
        log("past_orders"),
        log1p(datediff("as_of", "first_order_date") / 30),
        *[log1p(f"orders_{days}d") for days in _LOOKBACK_DAYS],
        (F.col("as_of") != latest_train_date).cast("double"),
    ]
    probability = _fit_logistic(
        snapshots.filter(F.col("as_of") < cutoff), features, F.col("bought_again")
    )
    return snapshots.filter(F.col("as_of") == cutoff).select(
        "customer_id",
        "past_orders",
        "last_order_date",
        "bought_again",
        probability.alias("probability"),
    )


def _fit_logistic(train: DataFrame, features: list[Column], label: Column) -> Column:
    """Fit a logistic regression and return the probability of ``label`` as a standalone column expression."""
    num_rows, num_positive = train.agg(count("*"), count_if(label)).first()
    if num_positive in (0, num_rows):
        return lit((num_positive + 1) / (num_rows + 2))
    labelled = train.select(
        array_to_vector(array(*features)), label.cast("double")
    ).toDF("features", "label")
    model = LogisticRegression(regParam=1 / num_rows, maxIter=25, tol=1e-5).fit(
        labelled
    )
    terms = [
        feature * weight
        for feature, weight in zip(features, model.coefficients.toArray().tolist())
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _buyer_snapshots(
    orders: DataFrame, as_of_dates: list[dt.date], horizon_days: int
) -> DataFrame:
    age_days = datediff("as_of", "order_date")
    past_order_date = when(age_days >= 0, F.col("order_date"))
    return (
        filter_known_ids(filter_dated_orders(orders), "customer_id")
        .withColumn("as_of", explode(lit(as_of_dates)))
        .groupBy("customer_id", "as_of")
        .agg(
            count(past_order_date).alias("past_orders"),
            F.min(past_order_date).alias("first_order_date"),
            F.max(past_order_date).alias("last_order_date"),
            *[
                count_if(age_days.between(0, days - 1)).alias(f"orders_{days}d")
                for days in _LOOKBACK_DAYS
            ],
            bool_or(age_days.between(-horizon_days, -1)).alias("bought_again"),
        )
        .filter(F.col("past_orders") > 0)
    )
