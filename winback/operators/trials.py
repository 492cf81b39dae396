"""Analyze the randomized discount trial against a holdout group that received no message."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt, when

from winback.functions.pricing import net_price
from winback.operators.attribution import with_state_at_send
from winback.operators.segments import segment_pairs
from winback.settings import DEFAULTS, Settings

# Critical z-value for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96


def compute_trial_results(
    trial: DataFrame,
    events: DataFrame,
    products: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute purchase rate, mean profit and their uplift over the holdout group, per intent tier and arm.

    Each assignment uses its pair's tier as of assignment time. Assignments with a missing outcome or an unknown
    product are excluded. Uplift is null for the holdout arm itself and for tiers without one.
    """
    assignments = trial.dropna(subset="bought").withColumnRenamed(
        "assigned_at", "sent_at"
    )
    segmented = segment_pairs(with_state_at_send(assignments, events), settings).join(
        products, "product_id"
    )
    profit = when(
        col("bought"), net_price(col("discount_applied")) - col("cost_price")
    ).otherwise(0.0)
    arms = segmented.groupBy("intent_tier", "held_out", "discount_applied").agg(
        count("*").alias("draws"),
        count_if("bought").alias("purchases"),
        F.sum(profit).alias("profit"),
    )

    is_holdout = col("held_out")
    tier_window = Window.partitionBy("intent_tier")
    control = {
        name: when(~is_holdout, F.sum(when(is_holdout, col(name))).over(tier_window))
        for name in ("draws", "purchases", "profit")
    }
    rate = col("purchases") / col("draws")
    mean_profit = col("profit") / col("draws")
    control_rate = control["purchases"] / control["draws"]
    std_error = sqrt(
        rate * (1 - rate) / col("draws")
        + control_rate * (1 - control_rate) / control["draws"]
    )
    metrics = {
        "purchase_rate": rate,
        "mean_profit": mean_profit,
        "effect": rate - control_rate,
        "effect_low": rate - control_rate - CONFIDENCE_Z_SCORE * std_error,
        "effect_high": rate - control_rate + CONFIDENCE_Z_SCORE * std_error,
        "extra_profit": mean_profit - control["profit"] / control["draws"],
    }
    return arms.withColumns(metrics).drop("profit")
