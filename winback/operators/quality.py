"""Data quality checks for stored tables. Parquet enforces no constraints, so they are validated after writing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when, zeroifnull

from winback.domain import CHANNELS, DISCOUNT, EVENT_TYPES, NUDGE, PAIR_KEY
from winback.functions.events import is_event
from winback.functions.records import make_struct
from winback.plans.execution import materialize
from winback.plans.joins import union_by_name, top_per_key, with_exists_flag
from winback.sources.schemas import EVENT_FIELDS, Table

DUPLICATE_EVENT_RULE = "event_repeated"

_EVENT_CONTENT_COLUMNS = [field.name for field in EVENT_FIELDS]
_REFERENCED_ENTITIES = ("user", "product")


def count_rule_violations(
    events: DataFrame, sent_offers: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the violation count and lowest violating id for each of the nine event and offer rules."""
    message_type = col("message_type")
    discount = col("discount_applied")
    offer_rules = {
        "offer_unknown_channel": ~col("channel").isin(*CHANNELS),
        "offer_type_mismatch": ~(
            ((message_type == DISCOUNT) & (discount > 0))
            | ((message_type == NUDGE) & (discount == 0))
        ),
        "offer_conversion_mismatch": col("converted")
        == col("conversion_timestamp").isNull(),
    }
    offers = sent_offers.withColumns({"rows": lit(1), "first_id": col("offer_id")})
    offer_stats = {
        rule: _violation_stats(is_violation)
        for rule, is_violation in offer_rules.items()
    }
    offer_violations = _summarize_violations(
        offers, "offer", offer_stats, users, products
    )

    event_groups = events.groupBy(*_EVENT_CONTENT_COLUMNS).agg(
        count("*").alias("rows"),
        F.min("event_id").alias("first_id"),
        F.max("event_id").alias("last_id"),
    )
    event_stats = {
        "event_unknown_type": _violation_stats(~is_event(*EVENT_TYPES)),
        DUPLICATE_EVENT_RULE: when(
            col("rows") > 1, make_struct(rows=col("rows") - 1, first_id=col("last_id"))
        ),
    }
    return union_by_name(
        [
            _with_first_duplicate_id(
                _summarize_violations(
                    event_groups, "event", event_stats, users, products
                ),
                events,
            ),
            offer_violations,
        ]
    )


def count_constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count the rows that violate a table's primary key and each of its NOT NULL constraints."""
    null_checks = {
        f"not_null_{field.name}": col(field.name).isNull()
        for field in table.fields
        if not field.nullable
    }
    per_key = df.groupBy(*table.key).agg(
        (count("*") - 1).alias("primary_key"),
        *(count_if(is_null).alias(name) for name, is_null in null_checks.items()),
    )
    totals = per_key.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("primary_key", *null_checks))
    )
    return totals.unpivot([], None, "constraint", "violations").select(
        lit(table.name).alias("table_name"), "*"
    )


def _summarize_violations(
    groups: DataFrame,
    rule_prefix: str,
    rule_stats: Mapping[str, Column],
    users: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Aggregate per-group violation stats into one row per rule, adding user and product foreign key checks."""
    pair_stats = {**rule_stats, "all": _violation_stats(lit(True))}
    pairs = groups.groupBy(*PAIR_KEY).agg(
        *(
            _merge_violation_stats(stats).alias(name)
            for name, stats in pair_stats.items()
        )
    )
    pairs = with_exists_flag(pairs, products, "product_id", "known_product")
    pairs = with_exists_flag(pairs, users, "user_id", "known_user")
    rules = {
        f"{rule_prefix}_unknown_{entity}": when(~col(f"known_{entity}"), pairs["all"])
        for entity in _REFERENCED_ENTITIES
    }
    rules |= {rule: col(rule) for rule in rule_stats}
    totals = pairs.agg(
        *(_merge_violation_stats(stats).alias(rule) for rule, stats in rules.items())
    ).unpivot([], None, "rule", "tally")
    return totals.selectExpr("rule", "tally.rows AS violations", "tally.first_id")


def _violation_stats(is_violation: Column) -> Column:
    """Return a struct of the group's ``rows`` count and ``first_id`` if it violates the rule, otherwise null."""
    return when(is_violation, struct("rows", "first_id"))


def _merge_violation_stats(stats: Column) -> Column:
    return make_struct(
        rows=zeroifnull(F.sum(stats["rows"])), first_id=F.min(stats["first_id"])
    )


def _with_first_duplicate_id(violations: DataFrame, events: DataFrame) -> DataFrame:
    """Set the duplicate rule's ``first_id`` to the lowest id of any event's second occurrence.

    Aggregation only finds the lowest id of any last occurrence. That is an upper bound, so only events up to that id
    are rescanned.
    """
    violations = materialize(violations, "findings")
    is_duplicate_rule = col("rule") == DUPLICATE_EVENT_RULE
    upper_bound = violations.filter(is_duplicate_rule).first().first_id
    ranked = top_per_key(
        events.filter(col("event_id") <= lit(upper_bound)),
        _EVENT_CONTENT_COLUMNS,
        ["event_id"],
        2,
    )
    (first_id,) = ranked.filter("place = 2").agg(F.min("event_id")).first()
    return violations.withColumn(
        "first_id", when(is_duplicate_rule, lit(first_id)).otherwise(col("first_id"))
    )
