"""Forecast whether a new bill will be approved, based on the outcomes of earlier bills."""

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    lit,
    lower,
    regexp_extract,
    struct,
    year,
    zeroifnull,
)

from plenaria.columns import AUTHOR_KEY, BILL_KEY, CHRONOLOGICAL_ORDER, COUNCIL_KEY
from plenaria.functions.outcomes import is_approved
from plenaria.operators.bills import first_approval_date, has_bill
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize
from plenaria.sources.store import write_snapshot

logger = logging.getLogger(__name__)

MODEL_DIR = "model"

# Smoothing for target encoding: each group gets this many pseudo-observations at the base rate.
_PRIOR_WEIGHT = 8
_TARGET_ENCODING_KEYS = {"author_rate": AUTHOR_KEY, "council_rate": COUNCIL_KEY}
_FEATURE_COLUMNS = ["first_status", "is_of_this_year", *_TARGET_ENCODING_KEYS]


class Forecast(NamedTuple):
    """Per-bill forecasts and their ROC AUC, which is None unless both classes are present."""

    bills: DataFrame
    area_under_roc: float | None


def forecast_approvals(
    events: DataFrame,
    output_dir: str,
    train_before: dt.date,
    forecast_from: dt.date,
    horizon_days: int = 180,
) -> Forecast:
    """Train on bills first seen before ``train_before``; score those from ``forecast_from`` on.

    Features come only from the bill's first event and the approval rates of its author and council
    in the training set. If the training set is empty, every probability is 0.5.
    """
    if train_before + dt.timedelta(days=horizon_days) > forecast_from:
        raise ValueError(
            "the fate of every training bill must be known before forecasts start"
        )
    bills = materialize(
        label_pending_bills(events, horizon_days).withColumn(
            "trains", col("first_date") < train_before
        )
    )
    (base_rate,) = bills.filter("trains").agg(avg("label")).first()
    in_forecast_period = col("first_date") >= forecast_from
    with write_snapshot(events.sparkSession, output_dir) as snapshot_dir:
        if base_rate is None:
            scored = bills.filter(in_forecast_period).withColumn(
                "probability", lit(0.5)
            )
        else:
            examples = _with_target_encodings(bills, base_rate, snapshot_dir)
            model = _train(examples.filter("trains"))
            model.save(f"{snapshot_dir}/{MODEL_DIR}")
            scored = model.transform(examples.filter(in_forecast_period)).withColumn(
                "probability", vector_to_array(col("probability"))[1]
            )
        result = scored.select(*BILL_KEY, "first_date", "approved", "probability")
        result.write.parquet(f"{snapshot_dir}/bills")
    forecasts = events.sparkSession.read.parquet(f"{snapshot_dir}/bills")
    auc = _area_under_roc(forecasts)
    logger.info("%s: area under the ROC curve %s", snapshot_dir, auc)
    return Forecast(forecasts, auc)


def label_pending_bills(events: DataFrame, horizon_days: int) -> DataFrame:
    """Return bills not approved at their first event, labelled by approval within the horizon."""
    first_event = F.min(struct(*CHRONOLOGICAL_ORDER, "author", "status"))
    days_to_approval = datediff(first_approval_date(), first_event["session_date"])
    bills = (
        events.filter(has_bill())
        .groupBy(*BILL_KEY)
        .agg(
            first_event["session_date"].alias("first_date"),
            first_event["author"].alias("author"),
            lower(coalesce(first_event["status"], lit(""))).alias("first_status"),
            (days_to_approval <= horizon_days).eqNullSafe(True).alias("approved"),
        )
    )
    # Old or malformed bill IDs rarely reappear, so an approval is rarely observed for them.
    bill_year = regexp_extract("bill_id", r"\A[1-9][0-9]*/([0-9]{4})\z", 1)
    return bills.filter(~is_approved("first_status")).withColumns(
        {
            "is_of_this_year": bill_year == year("first_date").cast("string"),
            "label": col("approved").cast("double"),
        }
    )


def _with_target_encodings(
    bills: DataFrame, base_rate: float, snapshot_dir: str
) -> DataFrame:
    """Add smoothed approval rates and save their counts alongside the model, which needs them.

    Training rows use leave-one-out encoding: a bill is excluded from its own rates.
    """
    own_count = col("trains").cast("int")
    n_approved = (
        zeroifnull("n_approved") - own_count * col("label") + _PRIOR_WEIGHT * base_rate
    )
    n_bills = zeroifnull("n_bills") - own_count + _PRIOR_WEIGHT
    training = bills.filter("trains")
    for name, group_key in _TARGET_ENCODING_KEYS.items():
        counts = training.groupBy(*group_key).agg(
            F.sum("label").alias("n_approved"), count("*").alias("n_bills")
        )
        counts.write.parquet(f"{snapshot_dir}/{name}")
        saved_counts = bills.sparkSession.read.schema(counts.schema).parquet(
            f"{snapshot_dir}/{name}"
        )
        rate = (n_approved / n_bills).alias(name)
        bills = lookup(bills, saved_counts, group_key).select(*bills.columns, rate)
    return bills


def _train(examples: DataFrame) -> PipelineModel:
    stages = [
        FeatureHasher(
            inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=1024
        ),
        LogisticRegression(family="binomial", regParam=0.01, maxIter=15),
    ]
    return Pipeline(stages=stages).fit(examples)


def _area_under_roc(forecasts: DataFrame) -> float | None:
    if forecasts.select("approved").distinct().count() < 2:
        return None
    labelled = forecasts.withColumn("label", col("approved").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
