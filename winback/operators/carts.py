"""Cart abandonment analysis: open carts, recovery time, co-abandoned products and substitute purchases."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    least,
    lit,
    product,
    row_number,
    struct,
    when,
)

from winback.domain import CART, CHECKOUT, PAIR_KEY, PURCHASE, REMOVE, SESSION_KEY
from winback.functions.events import any_event, is_event, when_event
from winback.functions.times import DAY, WEEK, periods_between
from winback.plans.execution import materialize
from winback.plans.skew import HotKeys
from winback.plans.tiles import tiled_self_join
from winback.plans.timeline import as_of_join, match_event_sequence

_PRODUCTS_PER_TILE_SIDE = 256


def find_abandoned_carts(events: DataFrame, *keys: str) -> DataFrame:
    """Return the keys with a cart event but no purchase, with the latest cart timestamp as ``carted_at``."""
    grouped_events = events.filter(is_event(CART, PURCHASE)).groupBy(*keys)
    outcomes = grouped_events.agg(
        F.max("event_ts").alias("carted_at"), any_event(PURCHASE).alias("bought")
    )
    return outcomes.filter(~col("bought")).drop("bought")


def top_abandoned_products(
    events: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the products abandoned by the most users. Products are grouped by name, and ties are broken by name."""
    by_name = (
        find_abandoned_carts(events, *PAIR_KEY)
        .join(products, "product_id")
        .groupBy(col("name").alias("product"))
    )
    sort_columns = [desc("abandon_count"), "product"]
    top_products = (
        by_name.agg(count_distinct("user_id").alias("abandon_count"))
        .orderBy(*sort_columns)
        .limit(top_n)
    )
    return top_products.select(
        row_number().over(Window.orderBy(*sort_columns)).alias("place"),
        "product",
        "abandon_count",
    )


def get_open_carts(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return the items still in each cart after removals and purchases, flagging price drops since they were added."""
    cart_change = struct(
        "event_ts", "event_id", is_event(CART).alias("adds"), "product_price"
    )
    pairs = (
        events.filter(is_event(CART, REMOVE, CHECKOUT, PURCHASE))
        .groupBy(*PAIR_KEY)
        .agg(
            F.max(when(~is_event(CHECKOUT), cart_change)).alias("last"),
            F.max(when_event(CHECKOUT, "event_ts")).alias("checkout_at"),
        )
    )
    added_at = col("last.event_ts")
    cart_price = col("last.product_price")
    false_lit = lit(False)
    items = pairs.filter("last.adds").join(products, "product_id", "left")
    return items.select(
        *PAIR_KEY,
        added_at.alias("added_at"),
        cart_price.alias("cart_price"),
        coalesce(col("checkout_at") >= added_at, false_lit).alias("reached_checkout"),
        col("selling_price").alias("current_price"),
        coalesce(col("selling_price") < cart_price, false_lit).alias("price_dropped"),
    )


def compute_recovery_curve(events: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of carted products not yet purchased after each day.

    Carts with no purchase by the end of the history are right-censored: they count only for the days observed.
    The unpartitioned windows process just one row per day.
    """
    ended_at = coalesce(PURCHASE, events.agg(F.max("event_ts")).scalar())
    daily_counts = (
        match_event_sequence(events, PAIR_KEY, [CART, PURCHASE])
        .withColumn("day_no", periods_between(col(CART), ended_at, DAY).cast("int"))
        .groupBy("day_no")
        .agg(
            count(PURCHASE).alias("bought"),
            count_if(col(PURCHASE).isNull()).alias("censored"),
        )
    )
    at_risk = F.sum(col("bought") + col("censored")).over(
        Window.orderBy(desc("day_no"))
    )
    survival_rate = product(1 - col("bought") / col("at_risk")).over(
        Window.orderBy("day_no")
    )
    return daily_counts.select(
        "day_no", at_risk.alias("at_risk"), "bought", "censored"
    ).withColumn("unbought_share", survival_rate)


def find_substitute_purchases(
    events: DataFrame, products: DataFrame, window: timedelta = WEEK
) -> DataFrame:
    """Match each abandoned product to the user's next purchase in the same category within ``window``."""
    catalogue = products.select("product_id", "category", "selling_price")
    abandoned = find_abandoned_carts(events, *PAIR_KEY).join(catalogue, "product_id")
    purchases = events.filter(is_event(PURCHASE)).join(catalogue, "product_id")
    first_purchase_agg = {
        "bought": (F.min, struct("event_ts", "event_id", "product_id", "selling_price"))
    }
    hot_keys = HotKeys.among(["user_id"], events.filter(is_event(CART, PURCHASE)))
    joined = as_of_join(
        abandoned,
        purchases,
        ["user_id", "category"],
        "carted_at",
        first_purchase_agg,
        hot_keys,
        looking_ahead=True,
    )
    return joined.filter(
        col("bought.event_ts") <= col("carted_at") + lit(window)
    ).select(
        *PAIR_KEY,
        "carted_at",
        col("bought.product_id").alias("substitute_id"),
        col("bought.event_ts").alias("bought_at"),
        (col("bought.selling_price") < col("selling_price")).alias("cheaper"),
    )


def find_co_abandoned_products(events: DataFrame) -> DataFrame:
    """Return product pairs abandoned together in at least two baskets (user sessions), with their lift.

    Uses prefix filtering: if two products share two baskets, at least one of those is not the largest basket of
    either product. Each product is therefore excluded from its largest basket before the self-join, and one lookup
    per candidate pair recovers the single basket this can miss. As a result, one oversized bot basket generates no
    pairs, two generate only pairs that belong in the result, and the counts remain exact.
    """
    items = materialize(_get_basket_items(events), "baskets")
    product_aggs = {"baskets": count("*"), "largest": F.max("basket")}
    prefixes = (
        HotKeys.among(["product_id"], items)
        .with_totals(items, product_aggs)
        .filter("basket != largest")
    )
    basket_size = col("basket.size")
    pairs = tiled_self_join(
        prefixes.filter(basket_size > 1),
        ["basket"],
        basket_size,
        "product_id",
        _PRODUCTS_PER_TILE_SIDE,
    )

    # Only the smaller of the two products' largest baskets can be missed. It contains one product, so look up the other.
    other_product_id = expr("IF(a.largest < b.largest, b.product_id, a.product_id)")
    lookup_keys = {
        "basket": least("a.largest", "b.largest"),
        "product_id": other_product_id,
    }
    candidates = pairs.groupBy("a", "b").count().withColumns(lookup_keys)
    pair_counts = candidates.join(
        items.withColumn("missed", lit(1)), list(lookup_keys), "left"
    ).select(
        col("a.product_id").alias("product_a"),
        col("b.product_id").alias("product_b"),
        (col("count") + coalesce("missed", lit(0))).alias("baskets"),
        col("a.baskets").alias("baskets_a"),
        col("b.baskets").alias("baskets_b"),
    )
    total_baskets = items.agg(count_distinct("basket").cast("double")).scalar()
    lift = (
        col("baskets")
        * total_baskets
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return pair_counts.filter("baskets >= 2").withColumn("lift", lift)


def _get_basket_items(events: DataFrame) -> DataFrame:
    """Return abandoned products with their ``basket``, a struct that sorts by basket size."""
    hot_keys = HotKeys.among(SESSION_KEY, events.filter(is_event(CART)))
    items = hot_keys.with_totals(
        find_abandoned_carts(events, *SESSION_KEY, "product_id"), {"size": count("*")}
    )
    return items.select("product_id", struct("size", *SESSION_KEY).alias("basket"))
