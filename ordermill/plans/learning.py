"""Jobs that train and evaluate models on a time-based split, and save their metrics against a baseline."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermill.functions.times import timestamp_literal
from ordermill.operators import miss_risk, volume
from ordermill.sources.folders import FolderStore
from ordermill.sources.workspace import materialize


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions for the held-out period, and the saved report comparing them with the baseline."""

    predictions: DataFrame
    quality: DataFrame


def forecast_orders(
    orders: DataFrame,
    train_start: datetime,
    first_hour: datetime,
    last_hour: datetime,
    reports: FolderStore,
) -> EvaluationResult:
    """Save hourly forecasts per region from ``first_hour`` to ``last_hour``, along with their error metrics."""
    forecasts = reports.save(
        "order_forecast",
        volume.forecast_volume(orders, train_start, first_hour, last_hour),
    )
    return EvaluationResult(
        forecasts,
        reports.save("forecast_quality", volume.compute_forecast_errors(forecasts)),
    )


def score_miss_risk(
    orders: DataFrame,
    shipments: DataFrame,
    train_cutoff: datetime,
    model_path: str,
    reports: FolderStore,
) -> EvaluationResult:
    """Train on orders before ``train_cutoff``, save the model, and score the held-out orders with the reloaded model."""
    labelled = miss_risk.labelled_orders(orders, shipments)
    labelled = materialize(
        labelled.withColumn(
            "held_out", col("event_ts") >= timestamp_literal(train_cutoff)
        ),
        "labels",
    )
    examples = materialize(
        miss_risk.aggregate_examples(labelled, "held_out"), "examples"
    )
    training = examples.filter("NOT held_out")

    miss_risk.fit(training).save(model_path)
    model = LogisticRegressionModel.load(model_path)

    scored = miss_risk.with_baseline(
        miss_risk.score(model, examples.filter("held_out")), training
    )
    metrics = reports.save(
        "miss_risk_quality",
        miss_risk.compute_roc_auc(scored, "miss_probability", "baseline"),
    )
    return EvaluationResult(
        miss_risk.score(model, labelled.filter("held_out")), metrics
    )
