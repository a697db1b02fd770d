"""Logistic regression for the risk that an order misses its shipment deadline.

The model uses only features known when the order is placed. Orders with identical features and label are
aggregated into one weighted example, so the training set does not grow with the number of orders.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    ifnull,
    lit,
    log2,
    struct,
)

from ordermill.functions.columns import union_all
from ordermill.operators.fulfillment import (
    MAX_SHIPMENT_DELAY,
    first_shipments,
    shipped_within,
)

_CATEGORICAL_FEATURES = ("order_priority", "sales_channel", "item_type")
FEATURE_COLUMNS = (*_CATEGORICAL_FEATURES, "size")

# The size feature is log2(units_sold), discretized into this many buckets per doubling.
_SIZE_BUCKETS = 4

# L2 regularization strength, relative to the summed log loss.
_PRIOR_STRENGTH = 10.0


def labelled_orders(
    orders: DataFrame, shipments: DataFrame, bound: timedelta = MAX_SHIPMENT_DELAY
) -> DataFrame:
    """Return each order's event time, features and ``missed`` label (true if not shipped within ``bound``)."""
    log2_units = log2(greatest(col("units_sold"), lit(1)))
    return first_shipments(
        orders, shipments, *_CATEGORICAL_FEATURES, "units_sold"
    ).select(
        "event_id",
        "event_ts",
        *_CATEGORICAL_FEATURES,
        (floor(log2_units * _SIZE_BUCKETS) / _SIZE_BUCKETS).alias("size"),
        (~ifnull(shipped_within(bound), lit(False))).alias("missed"),
    )


def aggregate_examples(labelled_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Count ``orders`` per combination of ``extra_cols``, features and label."""
    return labelled_df.groupBy(*extra_cols, *FEATURE_COLUMNS, "missed").agg(
        count("*").alias("orders")
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Hashing needs no vocabulary, so null and unseen categories add nothing to the score."""
    return FeatureHasher(
        numFeatures=1 << 13, inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(df)


def fit(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model to the output of :func:`aggregate_examples`.

    One featureless example is added per class so that the fit is defined for any training set.
    """
    prior = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS missed", "1L AS orders"
    )
    weighted_examples = union_all([train_df, prior]).withColumn(
        "label", col("missed").cast("double")
    )
    total_weight = weighted_examples.agg(F.sum("orders")).first()[0]
    estimator = LogisticRegression(
        weightCol="orders", regParam=_PRIOR_STRENGTH / total_weight, tol=1e-3
    )
    return estimator.fit(_with_features(weighted_examples))


def score(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Add ``miss_probability`` to a DataFrame that contains the feature columns."""
    probability = vector_to_array(col("probability"))[1].alias("miss_probability")
    return model.transform(_with_features(df)).select(*df.columns, probability)


def with_baseline(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``baseline``: the training miss rate for the same priority and channel, falling back to the overall rate."""
    join_key = struct("order_priority", "sales_channel").alias("pair")
    miss_rate = expr("sum(IF(missed, orders, 0)) / sum(orders)").alias("baseline")
    joined = (
        df.select("*", join_key)
        .join(train_df.groupBy(join_key).agg(miss_rate), "pair", "left")
        .drop("pair")
    )
    return joined.withColumn(
        "baseline", coalesce("baseline", train_df.agg(miss_rate).scalar())
    )


def compute_roc_auc(scored_examples: DataFrame, *score_cols: str) -> DataFrame:
    """Compute the exact ROC AUC of each score column, counting ties as half."""
    counts_by_score = (
        scored_examples.unpivot(
            ["missed", "orders"], list(score_cols), "scorer", "score"
        )
        .groupBy("scorer", "score")
        .agg(
            expr("sum(IF(missed, orders, 0D)) AS misses"),
            expr("sum(IF(missed, 0D, orders)) AS others"),
        )
        .withColumn(
            "others_up_to",
            F.sum("others").over(Window.partitionBy("scorer").orderBy("score")),
        )
    )
    auc_expr = "try_divide(sum(misses * (others_up_to - others / 2)), sum(misses) * sum(others)) AS roc_area"
    return counts_by_score.groupBy("scorer").agg(expr(auc_expr))
