"""Purchase propensity model for open user-product pairs, as an alternative to the rule-based probability."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count_if, inline, when

from winback.domain import PAIR_KEY, PURCHASE, REMOVE, STAGE_COUNTS
from winback.functions.events import is_event
from winback.functions.intent import has_bought
from winback.functions.records import make_struct
from winback.functions.times import HOUR, WEEK, timestamp_lit, periods_between
from winback.models.logistic import log_bucket, fit
from winback.plans.execution import materialize


def predict_purchase_propensity(
    events: DataFrame,
    products: DataFrame,
    cutoff: datetime,
    horizon: timedelta = WEEK,
    num_training_snapshots: int = 2,
) -> DataFrame:
    """Return a ``score`` for each pair open at the cutoff, and whether it was ``bought`` within the horizon.

    The model is trained on snapshots taken whole horizons before the cutoff, so their labels are known by then.
    Later events affect only the ``bought`` column and do not leak into the scores.
    """
    features = {
        "idle": log_bucket(periods_between(col("last_ts"), col("asked_at"), HOUR) / 24),
        "views": log_bucket(col("view_count")),
        "carted": col("cart_count") > 0,
        "checked_out": col("checkout_count") > 0,
        "removed": col("removed"),
        "price": log_bucket(col("selling_price")),
        "unlisted": col("selling_price").isNull(),
    }
    snapshot_times = [
        cutoff - horizon * offset for offset in range(num_training_snapshots + 1)
    ]
    pairs = _build_open_pair_snapshots(events, products, snapshot_times, horizon)
    is_training = col("asked_at") < timestamp_lit(cutoff)
    model = fit(pairs.filter(is_training), features, col("bought"))
    return pairs.filter(~is_training).select(
        *PAIR_KEY, model.probability().alias("score"), "bought"
    )


def _build_open_pair_snapshots(
    events: DataFrame,
    products: DataFrame,
    snapshot_times: Sequence[datetime],
    horizon: timedelta,
) -> DataFrame:
    """Build point-in-time features and labels for the pairs with events but no purchase before each snapshot time.

    All snapshots are computed in a single aggregation, so the events are read and shuffled once.
    """
    event_ts = col("event_ts")

    def build_snapshot(snapshot_time: datetime) -> Column:
        is_past = event_ts < timestamp_lit(snapshot_time)
        return make_struct(
            asked_at=timestamp_lit(snapshot_time),
            **{
                name: count_if(is_past & is_event(stage))
                for stage, name in STAGE_COUNTS.items()
            },
            removed=bool_or(is_past & is_event(REMOVE)),
            last_ts=F.max(when(is_past, event_ts)),
            bought=bool_or(
                ~is_past
                & (event_ts < timestamp_lit(snapshot_time + horizon))
                & is_event(PURCHASE)
            ),
        )

    relevant_events = events.filter(
        event_ts < timestamp_lit(max(snapshot_times) + horizon)
    )
    pairs = relevant_events.groupBy(*PAIR_KEY).agg(
        array(*map(build_snapshot, snapshot_times)).alias("at")
    )
    snapshots = pairs.join(products, "product_id", "left").select(
        *PAIR_KEY, "selling_price", inline("at")
    )
    return materialize(
        snapshots.filter(col("last_ts").isNotNull() & ~has_bought()), "open-pairs"
    )
