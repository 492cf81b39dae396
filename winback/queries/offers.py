"""Queries for offer decisions and the performance of sent offers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from winback.domain import PAIR_KEY
from winback.jobs.reports import write_offer_performance
from winback.operators import attribution, campaigns, offers, trials
from winback.plans.execution import materialize
from winback.queries.common import (
    KNOWN_PAIRS_SQL,
    NEXT_RUN_AT,
    PAIR_TIER_SQL,
    STAGE_COUNTS_SQL,
    half_even_sql,
    summarize_known_pairs,
    resolve_report_folder,
)
from winback.settings import DEFAULTS, Settings
from winback.sources.schemas import DISCOUNT_TRIAL
from winback.sources.store import open_shop


def offer_decisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the purchase probability, discounts, message type and margins for each known user-product pair."""
    return offers.with_offer_decisions(
        summarize_known_pairs(open_shop(spark, data_dir)), settings
    ).select(
        *PAIR_KEY,
        "purchase_probability",
        "raw_discount_pct",
        "final_discount_pct",
        "message_type",
        "original_margin",
        "post_discount_margin",
    )


OFFER_DECISIONS_SQL = f"""
WITH priced AS (
    SELECT *, purchase_count = 0 AS is_open, is_open AND net_margin >= 20 AS passes,
        if(selling_price > 0, (selling_price::DOUBLE - cost_price::DOUBLE) / selling_price::DOUBLE * 100, 0) AS margin
    FROM ({KNOWN_PAIRS_SQL})
)
SELECT user_id, product_id,
    if(is_open, CASE proposed WHEN 15 THEN 0.15 WHEN 10 THEN 0.35 ELSE 0.65 END
        - if(view_count > 12, 0.05, 0) - if(cart_count >= 2, 0.05, 0), 1)::DOUBLE AS purchase_probability,
    proposed AS raw_discount_pct,
    if(passes, proposed, 0) AS final_discount_pct,
    CASE WHEN NOT is_open THEN 'skip' WHEN passes THEN 'discount' ELSE 'nudge' END AS message_type,
    if(is_open, printf('%.2f', margin)::DOUBLE, NULL) AS original_margin,
    if(passes, printf('%.2f', net_margin)::DOUBLE, original_margin) AS post_discount_margin
FROM priced
"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size of the next retention run without executing it."""
    return offers.summarize_runs(summarize_known_pairs(open_shop(spark, data_dir)))


RUN_SUMMARY_SQL = f"""
SELECT count(*) AS segmented_pairs, count(*) FILTER (purchase_count = 0) AS offers,
    count(DISTINCT user_id) FILTER (purchase_count = 0) AS offered_users, 3 * offers AS rows_appended
FROM ({KNOWN_PAIRS_SQL})
"""


def capped_offer_selection(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = NEXT_RUN_AT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select at most one product per user for the next run, excluding pairs offered in the last seven days."""
    shop = open_shop(spark, data_dir)
    return offers.select_best_offer_per_user(
        shop.events, shop.users, shop.products, shop.offers, run_at, settings=settings
    )


CAPPED_OFFER_SELECTION_SQL = f"""
WITH pairs AS (
    SELECT user_id, product_id, {STAGE_COUNTS_SQL}, max(event_ts) AS last_seen
    FROM user_events SEMI JOIN users USING (user_id) SEMI JOIN products USING (product_id)
    WHERE event_ts < TIMESTAMP '2025-04-01 09:00:00' GROUP BY ALL
)
SELECT user_id, product_id, {PAIR_TIER_SQL} AS intent_tier, last_seen,
    count(*) OVER (PARTITION BY user_id) AS candidates
FROM pairs ANTI JOIN (FROM sent_offers WHERE sent_at >= TIMESTAMP '2025-03-25 09:00:00') USING (user_id, product_id)
WHERE purchase_count = 0
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY intent_tier <> 'Very High Intent', intent_tier <> 'High Intent', last_seen DESC, product_id
) = 1
"""


def margin_floor_scenarios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate the number and potential cost of discount offers under five margin floors."""
    return offers.simulate_margin_floors(
        summarize_known_pairs(open_shop(spark, data_dir)), settings=settings
    )


MARGIN_FLOOR_SCENARIOS_SQL = f"""
SELECT margin_floor, category,
    count(*) FILTER (net_margin >= margin_floor) AS discount_offers,
    count(*) FILTER (net_margin < margin_floor) AS nudge_offers,
    count(DISTINCT user_id) FILTER (net_margin >= margin_floor) AS discounted_users,
    coalesce(sum(selling_price * proposed::INT) FILTER (net_margin >= margin_floor), 0)::DOUBLE / 100 AS discount_value
FROM (SELECT *, unnest([10, 15, 20, 25, 30]) AS margin_floor FROM ({KNOWN_PAIRS_SQL}) WHERE purchase_count = 0)
GROUP BY ALL
"""


def probability_backtest(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = datetime(2025, 3, 25),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backtest the rule-based purchase probabilities at a cut-off against the following week's purchases."""
    return offers.backtest_probabilities(
        open_shop(spark, data_dir).events, cut_off, settings=settings
    )


PROBABILITY_BACKTEST_SQL = f"""
WITH pairs AS (
    SELECT user_id, product_id, {STAGE_COUNTS_SQL}, {PAIR_TIER_SQL} AS intent_tier
    FROM user_events WHERE event_ts < TIMESTAMP '2025-03-25' GROUP BY user_id, product_id
), later AS (
    SELECT DISTINCT user_id, product_id, 1 AS sale FROM user_events
    WHERE event_type = 'purchase' AND event_ts >= TIMESTAMP '2025-03-25' AND event_ts < TIMESTAMP '2025-04-01'
)
SELECT intent_tier,
    CASE intent_tier WHEN 'Very High Intent' THEN 15 WHEN 'High Intent' THEN 35 ELSE 65 END
        - if(view_count > 12, 5, 0) - if(cart_count >= 2, 5, 0) AS predicted_pct,
    count(*) AS pairs, count(sale) AS bought, 100 * count(sale) / count(*) AS observed_pct
FROM pairs LEFT JOIN later USING (user_id, product_id)
WHERE purchase_count = 0
GROUP BY ALL
"""


def offer_performance(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Return messages, conversions and conversion rate per discount tier, and write the ``offer_performance`` report."""
    performance = materialize(
        campaigns.offer_performance(open_shop(spark, data_dir).offers), "tiers"
    )
    write_offer_performance(resolve_report_folder(spark, report_dir), performance)
    return performance


OFFER_PERFORMANCE_SQL = f"""
SELECT *, {half_even_sql("10000 * conversions", "messages_sent")} / 100 AS conversion_rate
FROM (
    SELECT CASE WHEN discount_applied = 0 THEN 'No Discount (Nudge)'
                WHEN discount_applied IN (5, 10, 15) THEN discount_applied::INT || '% Discount'
                ELSE 'Other' END AS discount_tier,
        count(*) AS messages_sent, count(*) FILTER (converted) AS conversions
    FROM sent_offers GROUP BY ALL
)
"""


def channel_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare email, SMS and WhatsApp by volume, cost and cost per conversion."""
    return campaigns.channel_costs(open_shop(spark, data_dir).offers, settings)


CHANNEL_COSTS_SQL = """
SELECT channel, count(offer_id) AS messages, price::DOUBLE AS unit_cost, (messages * price)::DOUBLE AS total_cost,
    count(*) FILTER (converted) AS conversions, total_cost / nullif(conversions, 0) AS cost_per_conversion
FROM (VALUES ('email', 0.001), ('sms', 0.01), ('whatsapp', 0.02)) prices(channel, price)
LEFT JOIN sent_offers USING (channel)
GROUP BY channel, price
"""


def offer_profit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute profit and conversion lift over nudges for each category and discount level."""
    shop = open_shop(spark, data_dir)
    return campaigns.compute_offer_profit(shop.offers, shop.products, settings)


OFFER_PROFIT_SQL = """
WITH levels AS (
    SELECT category, discount_applied, count(*) AS messages, count(*) FILTER (converted) AS conversions,
        sum(if(converted, selling_price, 0))::DOUBLE * (1 - discount_applied / 100) AS net_revenue,
        sum(if(converted, cost_price, 0))::DOUBLE AS goods_cost,
        sum(CASE channel WHEN 'email' THEN 0.001 WHEN 'sms' THEN 0.01 WHEN 'whatsapp' THEN 0.02 ELSE 0 END)::DOUBLE
            AS message_cost
    FROM sent_offers JOIN products USING (product_id) GROUP BY category, discount_applied
)
SELECT l.*, l.net_revenue - l.goods_cost - l.message_cost AS profit,
    (l.conversions / l.messages) / (nullif(n.conversions, 0) / n.messages) AS lift
FROM levels l LEFT JOIN levels n ON n.category = l.category AND n.discount_applied = 0
"""


def offer_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the conversion rate changes as a user is repeatedly contacted about the same product."""
    return campaigns.compute_offer_fatigue(open_shop(spark, data_dir).offers)


OFFER_FATIGUE_SQL = """
WITH contacts AS (
    SELECT user_id, product_id, sent_at::DATE AS day, count(*) AS sent, bool_or(converted) AS converted
    FROM sent_offers GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER by_day AS contact_no, day - lag(day) OVER by_day AS gap
    FROM contacts WINDOW by_day AS (PARTITION BY user_id, product_id ORDER BY day)
)
SELECT contact_no::INT AS contact_no, count(*) AS contacts, sum(sent)::BIGINT AS messages,
    count(*) FILTER (converted) AS conversions, conversions / count(*) AS conversion_rate,
    sum(gap) / count(gap) AS mean_gap_days
FROM numbered GROUP BY contact_no
"""


def repeated_sends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the days with duplicate sends of an offer on the same channel, and the cost of the duplicates."""
    return campaigns.find_duplicate_sends(open_shop(spark, data_dir).offers, settings)


DUPLICATE_SENDS_SQL = """
SELECT sent_at::DATE AS send_date, count(*) AS messages, count(*) FILTER (copy > 1) AS repeats,
    sum(CASE channel WHEN 'email' THEN 0.001 WHEN 'sms' THEN 0.01 WHEN 'whatsapp' THEN 0.02 ELSE 0 END)
        FILTER (copy > 1)::DOUBLE AS wasted_cost
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY sent_at::DATE, user_id, product_id, channel, message_type, discount_applied
    ) AS copy
    FROM sent_offers
)
GROUP BY ALL
HAVING repeats > 0
"""


def offer_state_at_send(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair's activity as of each offer's send time, flagging offers for products already purchased."""
    shop = open_shop(spark, data_dir)
    lookup_columns = [*PAIR_KEY, "sent_at"]
    return attribution.with_state_at_send(
        shop.offers.select("offer_id", *lookup_columns), shop.events
    ).drop(*lookup_columns)


OFFER_STATE_AT_SEND_SQL = f"""
SELECT offer_id, {STAGE_COUNTS_SQL}, max(event_ts) AS last_event_ts,
    last(product_price ORDER BY event_ts, event_id) AS last_price, purchase_count > 0 AS already_bought
FROM sent_offers o
LEFT JOIN user_events e ON e.user_id = o.user_id AND e.product_id = o.product_id AND e.event_ts < o.sent_at
GROUP BY offer_id
"""


def channel_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases and revenue to channels, splitting each purchase equally across its preceding messages."""
    shop = open_shop(spark, data_dir)
    return attribution.attribute_revenue_to_channels(shop.events, shop.offers)


CHANNEL_REVENUE_ATTRIBUTION_SQL = """
SELECT channel, sum(1 / touches) AS credited_purchases, sum(product_price::DOUBLE / touches) AS credited_revenue
FROM (
    SELECT channel, product_price, count(*) OVER (PARTITION BY event_id) AS touches
    FROM user_events e LEFT JOIN sent_offers o ON o.user_id = e.user_id AND o.product_id = e.product_id
        AND sent_at < event_ts AND event_ts <= sent_at + INTERVAL 7 DAY
    WHERE event_type = 'purchase'
)
GROUP BY channel
"""


def pending_offer_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible 30 percent random sample of pending offers, for use as a test or holdout group."""
    return campaigns.sample_pending_offers(open_shop(spark, data_dir).offers, seed=seed)


def discount_trial_readout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the purchase and profit uplift of the nudge and each discount over the randomised trial's holdout."""
    shop = open_shop(spark, data_dir)
    return trials.compute_trial_results(
        shop.read(DISCOUNT_TRIAL), shop.events, shop.products, settings
    )


TRIAL_READOUT_SQL = f"""
WITH draws AS (
    SELECT held_out, discount_applied, bought, {STAGE_COUNTS_SQL}, {PAIR_TIER_SQL} AS intent_tier,
        if(bought, selling_price::DOUBLE * (1 - discount_applied / 100) - cost_price::DOUBLE, 0) AS profit
    FROM discount_trial t JOIN products p USING (product_id)
    LEFT JOIN user_events e ON e.user_id = t.user_id AND e.product_id = t.product_id AND event_ts < assigned_at
    WHERE bought IS NOT NULL
    GROUP BY trial_id, held_out, discount_applied, bought, selling_price, cost_price
), arms AS (
    SELECT intent_tier, held_out, discount_applied, count(*) AS draws, count(*) FILTER (bought) AS purchases,
        avg(bought::INT) AS purchase_rate, avg(profit) AS mean_profit
    FROM draws GROUP BY ALL
), controls AS (
    SELECT intent_tier AS tier, count(*) AS n, avg(bought::INT) AS c, avg(profit) AS base FROM draws
    WHERE held_out GROUP BY ALL
)
SELECT arms.*, purchase_rate - c AS effect,
    effect - 1.96 * sqrt(purchase_rate * (1 - purchase_rate) / draws + c * (1 - c) / n) AS effect_low,
    2 * effect - effect_low AS effect_high, mean_profit - base AS extra_profit
FROM arms LEFT JOIN controls ON tier = intent_tier AND NOT held_out
"""
