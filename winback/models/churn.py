"""Churn prediction from customer journey data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, lower, trim, when

from winback.models.logistic import log_bucket, fit
from winback.plans.execution import materialize
from winback.plans.joins import skew_safe_join

CATEGORICAL_COLUMNS = ("customer_segment", "acquisition_channel")

# Smooth each category's churn rate with this many visits at the global rate, so rare categories have little effect.
SMOOTHING_PSEUDOCOUNT = 50


def predict_churn(journeys: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the churn probability and actual ``churned`` label for each distinct visit on or after ``cutoff_date``.

    The model is trained on earlier visits with a known retention status. Segment and channel, regardless of
    cardinality, are target-encoded with smoothed training churn rates; unseen categories get the global rate.
    """
    visit_date = col("website_visit_date")
    feedback = col("customer_feedback_score")
    churned = col("customer_retention_status") == "Churned"
    is_training = (visit_date < cutoff_date) & churned.isNotNull()
    visits = materialize(
        journeys.filter(is_training | (visit_date >= cutoff_date)).distinct(), "visits"
    )
    visits = _with_target_encoding(visits, when(is_training, churned.cast("int")))
    features = {
        "feedback": when(feedback.between(1, 5), feedback - 3),
        "no_feedback": feedback.isNull(),
        "bounced": _normalize_category("bounce_status") == "bounced",
        "carted": col("add_to_cart") == 1,
        "checked_out": col("checkout_started") == 1,
        "purchased": col("purchase_completed") == 1,
        "pages": log_bucket(col("page_views")),
        **{column: col(f"{column}_effect") for column in CATEGORICAL_COLUMNS},
    }
    model = fit(visits.filter(is_training), features, churned)
    scoring_visits = visits.filter(visit_date >= cutoff_date)
    return scoring_visits.select(
        "customer_id",
        visit_date,
        model.probability().alias("score"),
        churned.alias("churned"),
    )


def _with_target_encoding(visits: DataFrame, target: Column) -> DataFrame:
    """Add ``<column>_effect``: the category's smoothed log-odds minus the global log-odds, rounded to one decimal."""
    count_exprs = [count(target).alias("known"), count_if(target == 1).alias("churned")]
    n_labelled, n_churned = visits.agg(*count_exprs).first()
    global_rate = (n_churned + 0.5) / (n_labelled + 1)
    result = visits
    smoothed_rate = (col("churned") + SMOOTHING_PSEUDOCOUNT * global_rate) / (
        col("known") + SMOOTHING_PSEUDOCOUNT
    )
    log_odds_ratio = F.round(
        log(smoothed_rate / (1 - smoothed_rate) * (1 - global_rate) / global_rate), 1
    )
    for column in CATEGORICAL_COLUMNS:
        category_counts = visits.groupBy(
            _normalize_category(column).alias("level")
        ).agg(*count_exprs)
        encodings = category_counts.select(
            "level", log_odds_ratio.alias(f"{column}_effect")
        )
        result = skew_safe_join(
            result.withColumn("level", _normalize_category(column)),
            encodings,
            ["level"],
            "left",
        ).drop("level")
    return result


def _normalize_category(column: str) -> Column:
    return lower(trim(column))
