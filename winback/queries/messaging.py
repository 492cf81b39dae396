"""Offer message generation, dispatch and delivery tracking."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from winback.domain import PAIR_KEY
from winback.functions.wording import DISCOUNT_SYSTEM_PROMPT, NUDGE_SYSTEM_PROMPT
from winback.jobs.copywriting import generate_messages
from winback.jobs.dispatch import DISPATCH_LOG, dispatch, to_delivery_receipts
from winback.jobs.redelivery import retry_failed_messages
from winback.operators import deliveries, message_rules, messages
from winback.operators.offers import select_eligible_offers
from winback.plans.services import Service
from winback.queries.common import (
    KNOWN_PAIRS_SQL,
    NEXT_RUN_AT,
    summarize_known_pairs,
    working_copy,
)
from winback.settings import DEFAULTS, Settings
from winback.sources.schemas import MODEL_REPLIES, NOTIFICATION_LOG
from winback.sources.store import Store, open_shop

ENRICHED_OFFERS_SQL = """
SELECT o.*, coalesce(u.name, 'Customer') AS name, u.email, u.phone, p.name AS listed_name,
    coalesce(p.name, 'our product') AS product_name, coalesce(p.category, '') AS category
FROM sent_offers o LEFT JOIN users u USING (user_id) LEFT JOIN products p USING (product_id)
"""

TEMPLATE_MESSAGE_SQL = """
    'Hi ' || name || if(
        message_type = 'discount',
        '! 🎉 Great news — we''re offering you an exclusive ' || discount_applied || '% discount on ' || product_name
            || '! This offer won''t last long, so grab it before it''s gone. Shop now and save!',
        '! 👋 We noticed you were checking out ' || product_name
            || '. It''s one of our most popular picks — loved for its quality and value. '
            || 'Don''t miss out, come back and complete your order today!'
    )"""

OPEN_OFFERS_SQL = f"""
SELECT *, if(net_margin >= 20, proposed, 0) AS discount_applied,
    if(net_margin >= 20, 'discount', 'nudge') AS message_type
FROM ({KNOWN_PAIRS_SQL}) WHERE purchase_count = 0
"""


def offer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the discount or nudge template for each stored offer."""
    shop = open_shop(spark, data_dir)
    return messages.render_template_messages(shop.offers, shop.users, shop.products)


OFFER_MESSAGES_SQL = (
    f"SELECT offer_id, {TEMPLATE_MESSAGE_SQL} AS message FROM ({ENRICHED_OFFERS_SQL})"
)


def offer_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build LLM prompts for the stored offers, deduplicated across channels and repeat sends."""
    shop = open_shop(spark, data_dir)
    return messages.build_prompts(shop.offers, shop.users, shop.products)


OFFER_PROMPTS_SQL = f"""
SELECT offer_id, user_id, product_id,
    if(message_type = 'discount', $${DISCOUNT_SYSTEM_PROMPT}$$, $${NUDGE_SYSTEM_PROMPT}$$) AS system_prompt,
    concat_ws(
        chr(10), 'Customer name: ' || name, 'Product: ' || product_name || ' (Category: ' || category || ')',
        if(message_type = 'discount', 'Discount: ' || discount_applied || '% off', NULL),
        if(message_type = 'discount', 'Write a discount offer message.',
            'Write a nudge message highlighting the product benefits.')
    ) AS user_prompt
FROM ({ENRICHED_OFFERS_SQL})
QUALIFY row_number() OVER (PARTITION BY user_id, product_id, message_type, discount_applied ORDER BY offer_id) = 1
"""


def model_messages_with_fallback(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest recorded LLM message for each eligible offer, falling back to the template."""
    shop = open_shop(spark, data_dir)
    messages_df = messages.with_recorded_messages(
        select_eligible_offers(summarize_known_pairs(shop), settings),
        shop.read(MODEL_REPLIES),
    )
    return messages_df.select(
        *PAIR_KEY,
        "origin",
        "reply_id",
        "model_text",
        col("message_text").alias("message"),
    )


MODEL_MESSAGES_WITH_FALLBACK_SQL = rf"""
WITH latest AS (
    SELECT user_id, product_id, reply_id, reply FROM model_replies WHERE kind = 'message' AND reply IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY replied_at DESC, reply_id DESC) = 1
)
SELECT user_id, product_id, if(reply IS NULL, 'template', 'model') AS origin, reply_id,
    regexp_replace(reply, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS model_text,
    coalesce(model_text, {TEMPLATE_MESSAGE_SQL}) AS message
FROM ({OPEN_OFFERS_SQL}) LEFT JOIN latest USING (user_id, product_id)
"""


def generate_model_messages(
    spark: SparkSession,
    data_dir: str,
    model: Service | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Generate an LLM message for each eligible offer; if a call fails, use the template and record the error.

    Responses are persisted so that re-reading the result does not call the model again.
    """
    offers_df = select_eligible_offers(
        summarize_known_pairs(open_shop(spark, data_dir)), settings
    )
    columns = [
        *PAIR_KEY,
        "message_type",
        "discount_applied",
        "origin",
        col("message_text").alias("message"),
        "error",
    ]
    return generate_messages(
        Store.scratch(spark), offers_df, NEXT_RUN_AT, model
    ).select(*columns)


def notification_dispatch(
    spark: SparkSession, data_dir: str, sender: Service | None = None
) -> DataFrame:
    """Resolve each stored offer's address for its channel, send it via ``sender`` (if provided) and log the result.

    When ``data_dir`` is a store, offers already in its dispatch log are skipped.
    """
    store = working_copy(spark, data_dir)
    return to_delivery_receipts(dispatch(store, store.offers, datetime.now(), sender))


NOTIFICATION_DISPATCH_SQL = f"""
SELECT offer_id, upper(channel) AS channel_tag, coalesce(if(channel = 'email', email, phone), '') AS recipient,
    if(channel = 'whatsapp' AND recipient NOT LIKE 'whatsapp:%', 'whatsapp:', '') || recipient AS address,
    if(channel = 'email', '🛒 ' || name || ', your ' || coalesce(listed_name, 'product') || ' is waiting!', NULL)
        AS subject,
    coalesce(message_text, '') AS body, true AS delivered
FROM ({ENRICHED_OFFERS_SQL}) WHERE channel IN ('email', 'sms', 'whatsapp')
"""


LOG_ENTRIES_SQL = r"""
SELECT DISTINCT *, channel_tag LIKE '%-FAILED' AS failed, regexp_replace(channel_tag, '-FAILED$', '') AS channel,
    failed AND regexp_matches(message, '\nERROR: ') AS splits,
    if(splits, regexp_extract(message, '(?s)^(.*)\nERROR: (.*)$', 1), message) AS body,
    if(splits, regexp_extract(message, '(?s)^(.*)\nERROR: (.*)$', 2), NULL) AS reason
FROM notification_log
"""


def notification_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's logged delivery status per user-product pair and day, without sending anything."""
    shop = open_shop(spark, data_dir)
    return deliveries.get_channel_status(
        shop.offers, shop.users, shop.read(DISPATCH_LOG)
    )


NOTIFICATION_STATUS_SQL = f"""
WITH outcomes AS (
    SELECT user_id, product_id, sent_at::DATE AS send_date, o.channel,
        if(bool_or(logged_at::DATE = sent_at::DATE), bool_or(NOT failed), NULL) AS ok
    FROM ({ENRICHED_OFFERS_SQL}) o
    LEFT JOIN ({LOG_ENTRIES_SQL}) e ON e.channel = upper(o.channel) AND body = coalesce(message_text, '')
        AND recipient = if(o.channel = 'email', email, phone) AND logged_at::DATE >= sent_at::DATE
    GROUP BY offer_id, user_id, product_id, sent_at, o.channel
)
SELECT user_id, product_id, send_date, bool_or(ok) FILTER (channel = 'email') AS email_ok,
    bool_or(ok) FILTER (channel = 'sms') AS sms_ok, bool_or(ok) FILTER (channel = 'whatsapp') AS whatsapp_ok
FROM outcomes GROUP BY ALL
"""


def delivery_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed messages from the log that have no subsequent successful delivery."""
    return deliveries.build_retry_queue(
        open_shop(spark, data_dir).read(NOTIFICATION_LOG)
    )


DELIVERY_RETRY_QUEUE_SQL = f"""
WITH entries AS ({LOG_ENTRIES_SQL})
SELECT channel, recipient, body, count(*) AS failures, max(logged_at) AS last_failed_at,
    first(reason ORDER BY logged_at DESC, reason DESC NULLS LAST) AS last_error
FROM entries f
WHERE failed AND NOT EXISTS (
    SELECT 1 FROM entries s
    WHERE NOT s.failed AND s.channel = f.channel AND s.recipient = f.recipient AND s.body = f.body
        AND s.logged_at >= f.logged_at
)
GROUP BY ALL
"""


def redelivery_run(
    spark: SparkSession, data_dir: str, sender: Service | None = None
) -> DataFrame:
    """Match retry queue entries to their offers, then resend and log those that are still eligible."""
    return retry_failed_messages(
        Store.working_copy(open_shop(spark, data_dir), NOTIFICATION_LOG), sender
    )


# Omits the wall-clock timestamps of the retry attempts.
REDELIVERY_OUTCOMES_SQL = f"""
SELECT q.channel, recipient, body, offer_id,
    CASE WHEN recipient = '' THEN 'no_address' WHEN offer_id IS NULL THEN 'no_offer'
         WHEN converted OR EXISTS (
            FROM user_events e WHERE e.user_id = o.user_id AND e.product_id = o.product_id AND event_type = 'purchase'
         ) THEN 'bought' ELSE 'resent' END AS outcome
FROM ({DELIVERY_RETRY_QUEUE_SQL}) q
LEFT JOIN (FROM ({ENRICHED_OFFERS_SQL}) WHERE channel IN ('email', 'sms', 'whatsapp')) o
    ON q.channel = upper(o.channel) AND body = coalesce(message_text, '')
        AND recipient = if(o.channel = 'email', email, phone)
QUALIFY row_number() OVER (PARTITION BY q.channel, recipient, body ORDER BY sent_at DESC, offer_id DESC) = 1
"""


def dead_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a suppression list of repeatedly failing emails and phone numbers to avoid wasted send costs."""
    return deliveries.find_unreachable_recipients(
        open_shop(spark, data_dir).read(NOTIFICATION_LOG)
    )


UNDELIVERABLE_ADDRESSES_SQL = f"""
WITH entries AS ({LOG_ENTRIES_SQL}), reached AS (
    SELECT channel, recipient, max(logged_at) AS reached_at FROM entries WHERE NOT failed GROUP BY ALL
)
SELECT channel, recipient, reached_at::DATE AS last_reached_on, count(DISTINCT logged_at::DATE) AS failed_days,
    max(logged_at)::DATE AS last_failed_on
FROM entries LEFT JOIN reached USING (channel, recipient)
WHERE recipient <> '' AND coalesce(logged_at > reached_at, true)
    AND NOT regexp_matches(coalesce(reason, ''), '429|503|time(d )?out')
GROUP BY ALL
HAVING failed_days >= 2
"""


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count mismatches between stored offers and logged deliveries by day, channel and recipient."""
    shop = open_shop(spark, data_dir)
    return deliveries.reconcile_deliveries(
        shop.offers, shop.users, shop.read(NOTIFICATION_LOG)
    )


DELIVERY_RECONCILIATION_SQL = f"""
WITH kept AS (
    SELECT sent_at::DATE AS send_date, channel, if(channel = 'email', email, phone) AS recipient, count(*) AS offers
    FROM sent_offers JOIN users USING (user_id)
    WHERE channel IN ('email', 'sms', 'whatsapp')
        AND sent_at::DATE >= (SELECT min(logged_at)::DATE FROM notification_log)
    GROUP BY ALL
), logged AS (
    SELECT logged_at::DATE AS send_date, lower(channel) AS channel, recipient,
        count(*) FILTER (NOT failed) AS successes, count(*) FILTER (failed) AS failures
    FROM ({LOG_ENTRIES_SQL}) GROUP BY 1, 2, 3
)
SELECT send_date, channel, recipient,
    coalesce(offers, 0) AS "stored", coalesce(successes, 0) AS delivered, coalesce(failures, 0) AS failed
FROM kept FULL JOIN logged USING (send_date, channel, recipient)
WHERE "stored" <> delivered
"""


def message_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sent message for customer and product names, exact discount, length and absence of Markdown."""
    shop = open_shop(spark, data_dir)
    return message_rules.audit_messages(shop.offers, shop.users, shop.products)


MESSAGE_RULE_AUDIT_SQL = r"""
WITH messages AS (
    SELECT o.*, nullif(regexp_extract(u.name, '[^ \t\n\r]+'), '') AS first_name, p.name AS product,
        coalesce(replace(message_text, nullif(p.name, ''), ''), message_text) AS rest,
        regexp_extract_all(rest, '([0-9]+([.][0-9]+)?)%', 1)::DOUBLE[] AS percentages
    FROM sent_offers o LEFT JOIN users u USING (user_id) LEFT JOIN products p USING (product_id)
    WHERE message_text IS NOT NULL
)
SELECT offer_id, contains(message_text, first_name) AS names_customer, contains(message_text, product) AS names_product,
    if(message_type = 'discount', list_distinct(percentages) = [discount_applied],
        percentages = [] AND rest NOT ILIKE '%discount%') AS discount_ok,
    len(regexp_extract_all(rest, '[.!?]+([ \t\n\r]|$)'))::INT AS sentences,
    regexp_matches(chr(10) || rest, '[*`]|\n#') AS has_markdown,
    names_customer IS NOT false AND names_product IS NOT false AND discount_ok AND sentences <= 4 AND NOT has_markdown
        AS passed
FROM messages
"""
