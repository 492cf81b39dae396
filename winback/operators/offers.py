"""Discount engine: offer selection, margin floor simulation and backtesting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    when,
)

from winback.domain import (
    CHANNELS,
    CONVERTED,
    DISCOUNT,
    NUDGE,
    PAIR_KEY,
    PURCHASE,
    SKIP,
    TIERS,
)
from winback.functions.events import is_event
from winback.functions.intent import has_bought
from winback.functions.numbers import round_double
from winback.functions.pricing import (
    meets_margin_floor,
    margin_pct,
    net_price,
    proposed_discount,
    purchase_probability_pct,
)
from winback.functions.records import make_struct
from winback.functions.times import WEEK, timestamp_lit
from winback.operators.behaviour import (
    counts_before,
    aggregate_pair_activity,
    with_details,
)
from winback.operators.segments import segment_pairs
from winback.settings import DEFAULTS, Settings
from winback.sources.schemas import TIMESTAMP_TYPE


def with_offer_decisions(
    summary: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the offer decision and its intermediate values to each row of a pair summary.

    The intent tier determines ``purchase_probability``, which determines ``raw_discount_pct``. That becomes
    ``final_discount_pct`` if it meets the margin floor; otherwise the message is a nudge with no discount.
    Converted pairs are marked to be skipped.
    """
    is_converted = col("intent_tier") == CONVERTED
    raw_discount = col("raw_discount_pct")
    final_discount = col("final_discount_pct")
    return (
        _with_proposed_discount(summary, settings)
        .withColumn(
            "final_discount_pct",
            when(
                meets_margin_floor(raw_discount, settings.margin_floor), raw_discount
            ).otherwise(0.0),
        )
        .withColumns(
            {
                "purchase_probability": col("chance_pct") / 100,
                "message_type": when(is_converted, SKIP)
                .when(final_discount > 0, DISCOUNT)
                .otherwise(NUDGE),
                "original_margin": when(~is_converted, margin_pct(net_price(lit(0.0)))),
                "post_discount_margin": when(
                    ~is_converted, margin_pct(net_price(final_discount))
                ),
            }
        )
        .withColumns(
            {
                name: round_double(col(name))
                for name in ("original_margin", "post_discount_margin")
            }
        )
        .drop("chance_pct")
    )


def select_eligible_offers(
    summary: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return offer decisions for unconverted pairs, with the final discount as ``discount_applied``."""
    return with_offer_decisions(
        summary.filter(~has_bought()), settings
    ).withColumnRenamed("final_discount_pct", "discount_applied")


def explode_channels(offers: DataFrame, sent_at: datetime) -> DataFrame:
    """Explode rendered offers into one ``sent_offers`` row per channel, with consecutive ids from ``offer_id``."""
    exploded = offers.select(
        "*", posexplode(lit(list(CHANNELS))).alias("channel_no", "channel")
    )
    initial_values = {
        "offer_id": col("offer_id") + col("channel_no"),
        "sent_at": timestamp_lit(sent_at),
        "converted": lit(False),
        "conversion_timestamp": lit(None).cast(TIMESTAMP_TYPE),
    }
    return exploded.withColumns(initial_values).drop("channel_no")


def summarize_runs(summary: DataFrame, *run_conditions: Column) -> DataFrame:
    """Count segmented pairs, offers, users reached and rows to append for each run over a pair summary.

    Multiple ``run_conditions`` are aggregated in one pass and produce one row each, in order. Each indicates whether
    a pair is still unconverted in that run, and is null if the pair is not part of the run.
    """
    is_unconverted = dict(enumerate(run_conditions or [~has_bought()]))
    per_user = summary.groupBy("user_id").agg(
        *(count(is_unconverted[run]).alias(f"pairs_{run}") for run in is_unconverted),
        *(
            count_if(is_unconverted[run]).alias(f"offers_{run}")
            for run in is_unconverted
        ),
    )

    def aggregate_run(run: int) -> Column:
        offer_count = col(f"offers_{run}")
        return make_struct(
            segmented_pairs=F.sum(f"pairs_{run}"),
            offers=F.sum(offer_count),
            offered_users=count_if(offer_count > 0),
        )

    totals = per_user.agg(
        array(*map(aggregate_run, is_unconverted)).alias("rows")
    ).select(inline("rows"))
    return totals.fillna(0).withColumn("rows_appended", col("offers") * len(CHANNELS))


def select_best_offer_per_user(
    events: DataFrame,
    users: DataFrame,
    products: DataFrame,
    sent_offers: DataFrame,
    run_at: datetime,
    cooldown: timedelta = WEEK,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select one product per user by highest tier, then most recent activity, then lowest product id.

    Products offered to the user within ``cooldown`` before the run are excluded.
    """
    unconverted = aggregate_pair_activity(
        events.filter(col("event_ts") < timestamp_lit(run_at))
    ).filter(~has_bought())
    in_cooldown = (
        sent_offers.filter(col("sent_at") >= timestamp_lit(run_at - cooldown))
        .select(*PAIR_KEY)
        .distinct()
    )
    candidates = segment_pairs(
        with_details(
            unconverted.join(in_cooldown, PAIR_KEY, "left_anti"), users, products
        ),
        settings,
    )
    sort_key = make_struct(
        tier_no=array_position(lit(list(TIERS)), col("intent_tier")),
        idle=timestamp_lit(run_at) - col("last_ts"),
        product_id=col("product_id"),
        intent_tier=col("intent_tier"),
        last_seen=col("last_ts"),
    )
    best_offers = candidates.groupBy("user_id").agg(
        F.min(sort_key).alias("best"), count("*").alias("candidates")
    )
    return best_offers.select(
        "user_id", "best.product_id", "best.intent_tier", "best.last_seen", "candidates"
    )


def simulate_margin_floors(
    summary: DataFrame,
    floors: Sequence[int] = (10, 15, 20, 25, 30),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute offer counts, discounted users and discount cost per category and candidate margin floor.

    Scenarios are kept as columns and unpivoted to rows only after the last shuffle.
    """
    raw_discount = col("raw_discount_pct")
    meets_floor = {floor: meets_margin_floor(raw_discount, floor) for floor in floors}
    discount_cents = col("selling_price") * raw_discount.cast("int")
    per_user = (
        _with_proposed_discount(summary.filter(~has_bought()), settings)
        .groupBy("category", "user_id")
        .agg(
            count("*").alias("offers"),
            *(
                count_if(meets_floor[floor]).alias(f"passing_{floor}")
                for floor in floors
            ),
            *(
                F.sum(when(meets_floor[floor], discount_cents).otherwise(0)).alias(
                    f"value_{floor}"
                )
                for floor in floors
            ),
        )
    )

    def aggregate_scenario(floor: int) -> Column:
        discount_count = col(f"passing_{floor}")
        return make_struct(
            margin_floor=floor,
            category=col("category"),
            discount_offers=F.sum(discount_count),
            nudge_offers=F.sum("offers") - F.sum(discount_count),
            discounted_users=count_if(discount_count > 0),
            discount_value=F.sum(f"value_{floor}").cast("double") / 100,
        )

    return (
        per_user.groupBy("category")
        .agg(array(*map(aggregate_scenario, floors)).alias("rows"))
        .select(inline("rows"))
    )


def backtest_probabilities(
    events: DataFrame,
    cutoff: datetime,
    horizon: timedelta = WEEK,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare predicted and observed purchase rates within ``horizon`` for pairs unconverted at ``cutoff``."""
    event_ts = col("event_ts")
    pairs = (
        events.filter(event_ts < timestamp_lit(cutoff + horizon))
        .groupBy(*PAIR_KEY)
        .agg(
            counts_before(cutoff).alias("past"),
            bool_or(is_event(PURCHASE)).alias("bought"),
        )
        .dropna(subset="past")
        .select("past.*", "bought")
    )
    return (
        _with_proposed_discount(pairs.filter(~has_bought()), settings)
        .groupBy("intent_tier", col("chance_pct").alias("predicted_pct"))
        .agg(count("*").alias("pairs"), count_if("bought").alias("bought"))
        .withColumn("observed_pct", 100 * col("bought") / col("pairs"))
    )


def _with_proposed_discount(pairs: DataFrame, settings: Settings) -> DataFrame:
    scored = segment_pairs(pairs, settings).withColumn(
        "chance_pct", purchase_probability_pct(col("intent_tier"))
    )
    return scored.withColumn("raw_discount_pct", proposed_discount(col("chance_pct")))
