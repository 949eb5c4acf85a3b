"""Predict from an A/B test's first message whether it will end with a winner."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    get,
    lit,
    log,
    max_by,
    min_by,
    size,
    sqrt,
    struct,
    tanh,
)

from clickgauge.functions.verdicts import DEFAULT_THRESHOLD, sort_by_ctr_desc
from clickgauge.models.classifier import Classifier
from clickgauge.operators.experiments.verdicts import evaluate_messages
from clickgauge.operators.frames import with_pushdown_barrier
from clickgauge.workspace import materialize


def predict_decided(
    messages: DataFrame, cutoff: datetime, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Train on tests that started before ``cutoff`` and score the remaining tests.

    Only tests with at least two valid messages are included. Each scored test has its predicted
    ``decided_probability`` and ``ends_decided``, the ground-truth label from its last message.
    """
    features = _build_features(threshold)
    tests = (
        evaluate_messages(messages, threshold)
        .groupBy("test_id")
        .agg(
            count("*").alias("messages"),
            min_by(struct("received_at", "variants"), "seq").alias("first"),
            max_by(col("winner_variant").isNotNull(), "seq").alias("ends_decided"),
        )
        .filter("messages >= 2")
    )
    examples = materialize(
        with_pushdown_barrier(
            tests, ranked=sort_by_ctr_desc(col("first.variants"))
        ).select(
            "test_id",
            "ends_decided",
            (col("first.received_at") < lit(cutoff)).alias("is_past"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    classifier = Classifier("ends_decided", list(features), regularisation=0.005)
    model = classifier.fit(examples.filter("is_past"))
    scored_df = classifier.score(
        model, examples.filter("NOT is_past"), "decided_probability"
    )
    return scored_df.select("test_id", "ends_decided", "decided_probability")


def _build_features(threshold: float) -> dict[str, Column]:
    """Build features from the top two variants' log CTR margin and its standard error."""
    best = get("ranked", 0)
    runner_up = coalesce(get("ranked", 1), best)
    best_ctr, runner_up_ctr = (
        (v["clicks"] + 0.5) / (v["views"] + 1.0) for v in (best, runner_up)
    )
    log_margin = log(best_ctr / runner_up_ctr / threshold)
    std_error = sqrt(1 / (best["clicks"] + 0.5) + 1 / (runner_up["clicks"] + 0.5))
    return {
        "lead": tanh(log_margin),
        "sure_lead": tanh(log_margin / std_error / 2),
        "very_sure_lead": asinh(log_margin / std_error),
        "noise": log(std_error),
        "variants": log(size("ranked")),
    }
