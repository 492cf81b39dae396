"""Cart, visit and click path queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.operators import carts, click_paths, prices, visits
from winback.queries.common import REVENUE_SQL
from winback.sources.store import open_shop

ABANDONED_PAIRS_SQL = """
SELECT user_id, product_id, max(event_ts) AS carted_at
FROM (FROM user_events WHERE event_type = 'add_to_cart')
ANTI JOIN (FROM user_events WHERE event_type = 'purchase') USING (user_id, product_id)
GROUP BY ALL
"""


def top_abandoned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five product names abandoned in the cart by the most users."""
    shop = open_shop(spark, data_dir)
    return carts.top_abandoned_products(shop.events, shop.products)


TOP_ABANDONED_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY abandon_count DESC, product)::INT AS place, *
FROM (
    SELECT name AS product, count(DISTINCT user_id) AS abandon_count
    FROM ({ABANDONED_PAIRS_SQL}) JOIN products USING (product_id) GROUP BY name
)
QUALIFY place <= 5
"""


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items currently in each cart, flagging price drops since they were added."""
    shop = open_shop(spark, data_dir)
    return carts.get_open_carts(shop.events, shop.products)


OPEN_CARTS_SQL = """
WITH last_moves AS (
    FROM user_events WHERE event_type IN ('add_to_cart', 'remove_from_cart', 'purchase')
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_ts DESC, event_id DESC) = 1
)
SELECT user_id, product_id, event_ts AS added_at, product_price AS cart_price,
    EXISTS (
        SELECT 1 FROM user_events e
        WHERE e.user_id = m.user_id AND e.product_id = m.product_id
            AND e.event_type = 'checkout_started' AND e.event_ts >= m.event_ts
    ) AS reached_checkout,
    selling_price AS current_price, coalesce(selling_price < product_price, false) AS price_dropped
FROM last_moves m LEFT JOIN products USING (product_id)
WHERE event_type = 'add_to_cart'
"""


CART_WAITS_SQL = """
SELECT *, (
    SELECT min(event_ts) FROM user_events e
    WHERE e.user_id = c.user_id AND e.product_id = c.product_id AND event_type = 'purchase' AND event_ts >= carted_at
) AS bought_at
FROM (
    SELECT user_id, product_id, min(event_ts) AS carted_at
    FROM user_events WHERE event_type = 'add_to_cart' GROUP BY ALL
) c
"""


def cart_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of carted products not yet purchased after each day, for scheduling reminders."""
    return carts.compute_recovery_curve(open_shop(spark, data_dir).events)


CART_RECOVERY_CURVE_SQL = f"""
WITH ended AS (
    SELECT bought_at,
        epoch_us(coalesce(bought_at, (SELECT max(event_ts) FROM user_events))) - epoch_us(carted_at) AS took
    FROM ({CART_WAITS_SQL})
), days AS (
    SELECT (took // 86400000000)::INT AS day_no, count(bought_at) AS bought, count(*) - bought AS censored
    FROM ended GROUP BY day_no
), risks AS (
    SELECT day_no, sum(bought + censored) OVER (ORDER BY day_no DESC)::BIGINT AS at_risk, bought, censored FROM days
)
SELECT *, product(1 - bought / at_risk) OVER (ORDER BY day_no) AS unbought_share FROM risks
"""


def substitute_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abandoned products for which the user bought another in the same category within a week."""
    shop = open_shop(spark, data_dir)
    return carts.find_substitute_purchases(shop.events, shop.products)


SUBSTITUTE_PURCHASES_SQL = f"""
SELECT a.user_id, a.product_id, carted_at, e.product_id AS substitute_id, event_ts AS bought_at,
    bought.selling_price < wanted.selling_price AS cheaper
FROM ({ABANDONED_PAIRS_SQL}) a
JOIN products wanted ON wanted.product_id = a.product_id
JOIN user_events e ON e.user_id = a.user_id AND event_type = 'purchase'
    AND event_ts > carted_at AND event_ts <= carted_at + INTERVAL 7 DAY
JOIN products bought ON bought.product_id = e.product_id AND bought.category = wanted.category
QUALIFY row_number() OVER (PARTITION BY a.user_id, a.product_id ORDER BY event_ts, event_id) = 1
"""


def products_abandoned_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products abandoned in the same carts, as candidates for bundle offers."""
    return carts.find_co_abandoned_products(open_shop(spark, data_dir).events)


PRODUCTS_ABANDONED_TOGETHER_SQL = """
WITH left_behind AS (
    SELECT user_id, session_id, product_id FROM user_events WHERE event_type = 'add_to_cart'
    EXCEPT
    SELECT user_id, session_id, product_id FROM user_events WHERE event_type = 'purchase'
), items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS held FROM left_behind
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
    a.held AS baskets_a, b.held AS baskets_b,
    count(*) * (SELECT count(DISTINCT (user_id, session_id)) FROM items) / (a.held * b.held) AS lift
FROM items a JOIN items b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.held, b.held
HAVING count(*) >= 2
"""


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity timeout, flagging visits with an abandoned cart."""
    return visits.sessionize_events(open_shop(spark, data_dir).events)


VISIT_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE AS resumes
    FROM user_events
), numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit FROM gaps
)
SELECT user_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS event_count,
    count(DISTINCT product_id) AS product_count, {REVENUE_SQL},
    bool_or(event_type = 'add_to_cart') AND NOT bool_or(event_type = 'purchase') AS abandoned
FROM numbered GROUP BY user_id, visit
"""


def markov_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate from click paths the probability that a session converts within ten steps, per product and stage."""
    return click_paths.compute_purchase_probabilities(open_shop(spark, data_dir).events)


MARKOV_PURCHASE_PROBABILITY_SQL = """
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT product_id, event_type, lead(product_id) OVER path AS next_product, lead(event_type) OVER path AS next_type
    FROM user_events
    WHERE event_type IN ('product_view', 'add_to_cart', 'remove_from_cart', 'checkout_started', 'purchase')
    WINDOW path AS (PARTITION BY user_id, session_id ORDER BY event_ts, event_id)
    QUALIFY event_type <> 'purchase'
), worth(step, product_id, event_type, moves, purchase_probability) AS (
    SELECT 0, product_id, event_type, count(*), 0::DOUBLE FROM moves GROUP BY product_id, event_type
    UNION ALL
    SELECT (SELECT max(step) + 1 FROM worth), m.product_id, m.event_type, count(*),
        avg(if(m.next_type = 'purchase', 1, coalesce(w.purchase_probability, 0)))
    FROM moves m LEFT JOIN worth w ON w.product_id = m.next_product AND w.event_type = m.next_type
    WHERE (SELECT max(step) FROM worth) < 10
    GROUP BY m.product_id, m.event_type
)
SELECT * EXCLUDE (step) FROM worth WHERE step = 10
"""


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over view transitions, to select the popular products that nudges promote."""
    shop = open_shop(spark, data_dir)
    return click_paths.compute_product_pagerank(shop.events, shop.products)


PRODUCT_BROWSE_RANK_SQL = """
WITH RECURSIVE moves AS (
    SELECT product_id AS source, lead(product_id) OVER (PARTITION BY user_id, session_id ORDER BY event_ts, event_id)
        AS target
    FROM user_events SEMI JOIN products USING (product_id) WHERE event_type = 'product_view'
), edges AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS weight
    FROM moves WHERE source <> target GROUP BY source, target
), ranks(step, product_id, browse_rank) AS (
    SELECT 0, product_id, 1 / count(*) OVER () FROM products
    UNION ALL
    SELECT step + 1, product_id, 0.85 * coalesce(received, 0) + (0.15 + 0.85 * (
        SELECT coalesce(sum(browse_rank), 0) FROM ranks ANTI JOIN edges ON source = product_id
    )) / (SELECT count(*) FROM products)
    FROM ranks LEFT JOIN (
        SELECT target, sum(weight * browse_rank) AS received
        FROM edges JOIN ranks ON source = product_id GROUP BY target
    ) ON target = product_id
    WHERE step < 20
)
SELECT product_id, browse_rank FROM ranks WHERE step = 20
"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history, so that backtests and models can use point-in-time prices."""
    return prices.build_price_history(open_shop(spark, data_dir).events)


PRICE_HISTORY_SQL = """
WITH changes AS (
    SELECT product_id, event_ts AS valid_from, arg_max(product_price, event_id) AS price
    FROM user_events GROUP BY product_id, event_ts
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY event_ts)
), periods AS (
    SELECT product_id, valid_from, lead(valid_from) OVER in_time AS valid_to, price,
        lag(price) OVER in_time AS previous_price
    FROM changes WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from)
)
SELECT p.*, count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchases
FROM user_events e ASOF JOIN periods p ON e.product_id = p.product_id AND event_ts >= valid_from
GROUP BY ALL
"""
