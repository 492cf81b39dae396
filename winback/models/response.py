"""Offer response modelling and uplift-based discount selection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, bool_or, col, lit, rint, when

from winback.domain import CHANNELS, DISCOUNT, NUDGE, PAIR_KEY
from winback.functions.intent import has_bought
from winback.functions.pricing import meets_margin_floor, net_price
from winback.functions.records import make_struct
from winback.functions.times import HOUR, WEEK, date_of, timestamp_lit, periods_between
from winback.models.logistic import LogisticModel, log_bucket, fit, one_hot_encode
from winback.operators.attribution import with_state_at_send
from winback.operators.behaviour import aggregate_pair_activity
from winback.plans.execution import materialize
from winback.settings import DEFAULTS, Settings


def predict_response(
    sent_offers: DataFrame,
    products: DataFrame,
    events: DataFrame,
    training_cutoff: datetime,
) -> DataFrame:
    """Return the conversion probability and actual outcome of each message sent at or after ``training_cutoff``.

    The model is trained on earlier messages. Features use only events from before each message was sent.
    """
    messages = sent_offers.select(
        "offer_id", *PAIR_KEY, "discount_applied", "channel", "sent_at", "converted"
    )
    prices = products.select("product_id", "selling_price")
    enriched = (
        with_state_at_send(messages, events)
        .join(prices, "product_id", "left")
        .drop(*PAIR_KEY)
    )
    enriched = materialize(enriched, "messages")
    features = {
        "discount": _scale_discount(col("discount_applied")),
        **one_hot_encode("channel", col("channel"), CHANNELS),
        **_shopper_features(),
    }
    is_training = col("sent_at") < timestamp_lit(training_cutoff)
    model = fit(enriched.filter(is_training), features, col("converted"))
    return enriched.filter(~is_training).select(
        "offer_id", model.probability().alias("score"), "converted"
    )


def choose_discounts_by_uplift(
    sent_offers: DataFrame,
    products: DataFrame,
    events: DataFrame,
    run_at: datetime,
    discounts: Sequence[float] = (5.0, 10.0, 15.0),
    conversion_window: timedelta = WEEK,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Choose the discount (possibly none) that maximises expected profit for each open pair with a known product.

    Non-zero discounts must meet the margin floor. A single model predicts conversion from discount and shopper
    features, trained on contacts whose ``conversion_window`` has elapsed. Scoring each discount gives
    ``uplift_<discount>``, the increase in probability over a plain nudge. Past discounts were not randomised, so the
    uplifts are causal only to the extent that the features explain treatment assignment; validate a new policy on a
    hold-out group.
    """
    history = events.filter(col("event_ts") < timestamp_lit(run_at))
    model = _train_uplift_model(
        sent_offers.filter(col("sent_at") < timestamp_lit(run_at - conversion_window)),
        products,
        history,
    )

    # Score each open pair as if it were contacted at the run time.
    pairs = (
        aggregate_pair_activity(history)
        .filter(~has_bought())
        .join(products, "product_id")
    )
    pairs = pairs.withColumns(
        {"sent_at": timestamp_lit(run_at), "last_event_ts": col("last_ts")}
    )
    levels = {
        f"{discount:g}".replace(".", "_"): lit(float(discount))
        for discount in (0, *discounts)
    }
    predictions = {
        name: replace(model, features=_uplift_features(level)).probability()
        for name, level in levels.items()
    }
    pairs = pairs.withColumn("chances", make_struct(**predictions))

    probabilities = col("chances")
    message_costs = float(sum(settings.channel_costs.values()))
    options = []
    for name, discount in levels.items():
        profit = (
            probabilities[name] * (net_price(discount) - col("cost_price"))
            - message_costs
        )
        option = make_struct(
            profit=profit,
            thrift=-discount,
            discount=discount,
            chance=probabilities[name],
        )
        options.append(
            when(
                (discount == 0) | meets_margin_floor(discount, settings.margin_floor),
                option,
            )
        )
    return pairs.withColumn("best", array_max(array(*options))).select(
        *PAIR_KEY,
        probabilities["0"].alias("base_probability"),
        *(
            (probabilities[name] - probabilities["0"]).alias(f"uplift_{name}")
            for name in levels
            if name != "0"
        ),
        col("best.discount").alias("discount_pct"),
        when(col("best.discount") > 0, DISCOUNT).otherwise(NUDGE).alias("message_type"),
        col("best.chance").alias("purchase_probability"),
        col("best.profit").alias("expected_profit"),
    )


def _train_uplift_model(
    sent_offers: DataFrame, products: DataFrame, events: DataFrame
) -> LogisticModel:
    """Train on contacts (messages grouped by pair, day and discount) for products the user had not yet bought."""
    contacts = sent_offers.groupBy(
        *PAIR_KEY, date_of("sent_at").alias("day"), "discount_applied"
    ).agg(F.min("sent_at").alias("sent_at"), bool_or("converted").alias("converted"))
    training_data = (
        with_state_at_send(contacts, events)
        .filter(~has_bought())
        .join(products, "product_id")
    )
    return fit(
        training_data, _uplift_features(col("discount_applied")), col("converted")
    )


def _shopper_features() -> dict[str, Column]:
    return {
        "idle": log_bucket(
            periods_between(col("last_event_ts"), col("sent_at"), HOUR) / 24
        ),
        "unseen": col("last_event_ts").isNull(),
        "views": log_bucket(col("view_count")),
        "carted": col("cart_count") > 0,
        "checked_out": col("checkout_count") > 0,
        "already_bought": has_bought(),
        "price": log_bucket(col("selling_price")),
    }


def _uplift_features(discount: Column) -> dict[str, Column]:
    """Return shopper and discount features, plus interaction terms that let the discount effect vary by shopper."""
    shopper = _shopper_features()
    scaled_discount = _scale_discount(discount)
    interactions = {
        f"discount*{name}": scaled_discount * shopper[name].cast("double")
        for name in ("carted", "checked_out", "price")
    }
    return {**shopper, "discount": scaled_discount, **interactions}


def _scale_discount(discount: Column) -> Column:
    """Round a percentage to the nearest 0.5 and divide by 10. Values outside 0-100 become null (no discount)."""
    return when(discount.between(0, 100), rint(discount * 2) / 20)
