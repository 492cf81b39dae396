"""Erase idle accounts from every table that contains their contact details, behaviour or messages.

A store retains its version history, and jobs only delete files they wrote themselves. Erasure therefore writes a new
store that never contains the erased rows. Once the other jobs have switched to it, the old folder can be deleted.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, count, explode, lit

from winback.functions.times import timestamp_lit
from winback.jobs.dispatch import DISPATCH_LOG
from winback.jobs.retention import get_completed_run_markers
from winback.plans.execution import materialize, run_concurrently
from winback.plans.joins import cross_join_aggregates, union_by_name
from winback.plans.skew import HotKeys
from winback.settings import DEFAULTS, Settings
from winback.sources.schemas import (
    MODEL_REPLIES,
    OFFER_CONVERSIONS,
    PRODUCTS,
    SENT_OFFERS,
    USER_EVENTS,
    USERS,
    Table,
)
from winback.sources.store import Store, repartition_for_write
from winback.sources.tables import Shop

PERSONAL_DATA_TABLES = (
    USERS,
    USER_EVENTS,
    SENT_OFFERS,
    MODEL_REPLIES,
    OFFER_CONVERSIONS,
    DISPATCH_LOG,
)

_MARKER_KEY = "erasure/idle_before"


def erase_idle_accounts(
    source: Shop, target: Store, run_at: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Copy the source tables to a new store, excluding accounts whose last event is more than ``idle_days`` old.

    Accounts with no events are retained, as are log entries whose recipient is shared with a retained account.
    Summaries and rejected rows are not copied. All tables are published atomically, and a completed erasure is
    skipped on rerun. Returns each table's row counts before and after, with the latter read back from the target.
    """
    idle_cutoff = run_at - timedelta(days=settings.idle_days)
    if target.marks.get(_MARKER_KEY) != idle_cutoff.isoformat():
        if target.version:
            raise ValueError(
                f"{target.path} holds other rows already; an erasure needs a new store"
            )
        retained = {
            PRODUCTS: source.products,
            **_get_retained_rows(source, idle_cutoff),
        }
        staged = run_concurrently(
            source.spark,
            *(
                partial(
                    target.stage, table, repartition_for_write(table, retained[table])
                )
                for table in retained
            ),
        )
        target.publish(
            replace=staged,
            marks={
                **_get_inherited_markers(source),
                _MARKER_KEY: idle_cutoff.isoformat(),
            },
        )
    return union_by_name(
        _compare_row_counts(source, target, table) for table in PERSONAL_DATA_TABLES
    )


def _get_retained_rows(shop: Shop, idle_cutoff: datetime) -> dict[Table, DataFrame]:
    idle_flags = shop.events.groupBy("user_id").agg(
        (F.max("event_ts") < timestamp_lit(idle_cutoff)).alias("idle")
    )
    accounts = materialize(
        shop.users.join(idle_flags, "user_id", "left").fillna({"idle": False}),
        "accounts",
    )
    idle_user_ids = accounts.filter("idle").select("user_id")
    contacts = accounts.select(
        "idle", explode(array("email", "phone")).alias("recipient")
    ).filter("recipient != ''")
    keys_to_erase = {
        **dict.fromkeys(
            [USERS, USER_EVENTS, SENT_OFFERS, MODEL_REPLIES], idle_user_ids
        ),
        OFFER_CONVERSIONS: shop.offers.join(
            idle_user_ids, "user_id", "left_semi"
        ).select("offer_id"),
        DISPATCH_LOG: contacts.groupBy("recipient")
        .agg(bool_and("idle").alias("idle"))
        .filter("idle")
        .drop("idle"),
    }
    retained = run_concurrently(
        shop.spark,
        *(
            partial(_skew_safe_anti_join, shop.read(table), keys)
            for table, keys in keys_to_erase.items()
        ),
    )
    return dict(zip(keys_to_erase, retained))


def _skew_safe_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` with ``keys``, handling skewed join keys.

    A plain anti-join would sort all rows for the guest account, or for a placeholder contact, in a single task.
    """
    return HotKeys.among(keys.columns, rows).without(rows, keys)


def _get_inherited_markers(source: Shop) -> dict:
    """Return the markers that prevent the new store from reusing erased ids or repeating completed runs."""
    return (
        source.id_marks(USER_EVENTS, SENT_OFFERS) | get_completed_run_markers(source)
        if isinstance(source, Store)
        else {}
    )


def _compare_row_counts(source: Shop, target: Store, table: Table) -> DataFrame:
    before = col("rows_before")
    after = col("rows_after")
    counts = cross_join_aggregates(
        source.read(table).agg(count("*").alias("rows_before")),
        target.read(table).agg(count("*").alias("rows_after")),
    )
    return counts.select(
        lit(table.name).alias("table_name"),
        before,
        (before - after).alias("rows_removed"),
        after,
    )
