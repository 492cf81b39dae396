"""Customer RFM scoring and identity resolution."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    posexplode,
    regexp_replace,
    struct,
    translate,
    trim,
    when,
)

from winback.domain import PURCHASE, SESSION_KEY
from winback.functions.events import is_event
from winback.functions.numbers import money_sum
from winback.functions.times import MICROSECOND, time_bucket
from winback.operators.behaviour import COUNT_COLUMNS, activity_aggregates
from winback.plans.execution import materialize
from winback.plans.graphs import connected_components
from winback.plans.joins import skew_safe_join
from winback.plans.ranking import with_global_row_number
from winback.plans.skew import HotKeys

NUM_RFM_BUCKETS = 5
MIN_PHONE_DIGITS = 7


def compute_rfm_scores(events: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend by exact quintile. Ties get the same score.

    A single distributed sort finds the four quintile boundaries of each metric, and every buyer is scored against
    those twelve values.
    """
    purchases_by_user = events.filter(is_event(PURCHASE)).groupBy("user_id")
    buyers = purchases_by_user.agg(
        F.max("event_ts").alias("last_purchase"),
        count_distinct("session_id").alias("order_count"),
        money_sum("product_price").alias("spend"),
    )
    buyers = materialize(buyers, "buyers")
    metrics = {
        "recency_score": time_bucket(col("last_purchase"), MICROSECOND),
        "frequency_score": col("order_count"),
        "spend_score": (col("spend") * 100).cast("bigint"),
    }
    scores = {
        name: sum(((value > bound).cast("int") for bound in bounds), lit(1))
        for (name, value), bounds in zip(
            metrics.items(), _compute_quintile_bounds(buyers, list(metrics.values()))
        )
    }
    return buyers.withColumns(scores)


def _compute_quintile_bounds(
    buyers: DataFrame, metrics: list[Column]
) -> list[list[int]]:
    """Return the inclusive upper bounds of the lowest four quintiles for each integer metric."""
    buyer_count = buyers.count()
    boundary_ranks = [
        -(-buyer_count * bucket // NUM_RFM_BUCKETS)
        for bucket in range(1, NUM_RFM_BUCKETS)
        if buyer_count
    ]
    ranks_by_metric = [
        [metric_index * buyer_count + rank for rank in boundary_ranks]
        for metric_index in range(len(metrics))
    ]
    metric_values = buyers.select(
        "user_id", posexplode(array(*metrics)).alias("measure", "value")
    )
    ranked = with_global_row_number(
        metric_values, ["measure", "value", "user_id"], "rank"
    )
    value_by_rank = dict(
        ranked.filter(col("rank").isin(sum(ranks_by_metric, [])))
        .select("rank", "value")
        .collect()
    )
    return [[value_by_rank[rank] for rank in ranks] for ranks in ranks_by_metric]


def link_accounts(users: DataFrame) -> DataFrame:
    """Group accounts that share an email or phone, directly or transitively, under the group's lowest user id."""
    email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    phone = regexp_replace("phone", "[^0-9]", "")
    # Email keys contain an @ and phone keys only digits, so they can share a column without colliding.
    contact_keys = array(
        when(email.contains("@"), email), when(length(phone) >= MIN_PHONE_DIGITS, phone)
    )
    contacts = users.select(
        col("user_id").alias("node"), explode(contact_keys).alias("contact")
    ).dropna()
    edges = HotKeys.among(["contact"], contacts).with_totals(
        contacts, {"other": F.min("node")}
    )

    members = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    user_groups = (
        users.select("user_id")
        .join(members, "user_id", "left")
        .withColumn("group_id", coalesce("group_id", "user_id"))
    )
    joined = skew_safe_join(user_groups, group_sizes, ["group_id"], "left")
    return joined.select(
        "user_id", "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )


def find_account_switches(events: DataFrame) -> DataFrame:
    """Return the activity of each ``earlier_account`` in sessions that ended under a different ``user_id``.

    This is typically guest browsing before sign-in. All other reports attribute it to the guest account, which
    cannot be messaged. A session ends with its latest event, with ties broken by the highest event id.
    """
    last_event = F.max(struct("event_ts", "event_id")).alias("last_event")
    account_activity = (
        events.groupBy(*SESSION_KEY)
        .agg(*activity_aggregates(), last_event)
        .withColumnRenamed("user_id", "earlier_account")
    )
    final_account_agg = {
        "ending": F.max(struct("last_event", col("earlier_account").alias("user_id")))
    }
    sessions = HotKeys.among(["session_id"], events).with_totals(
        account_activity, final_account_agg
    )
    account_switches = sessions.filter("earlier_account != ending.user_id")
    return account_switches.select(
        "session_id", "ending.user_id", "earlier_account", *COUNT_COLUMNS, "last_ts"
    )
