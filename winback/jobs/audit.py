"""Data quality audit of the stored tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from winback.operators.quality import count_constraint_violations, count_rule_violations
from winback.plans.execution import run_concurrently
from winback.plans.joins import union_by_name
from winback.sources.schemas import SHOP_TABLES, Table
from winback.sources.store import Store

RULE_VIOLATIONS = Table.of(
    "rule_violations", rule="string", violations="bigint", first_id="bigint"
)
CONSTRAINT_VIOLATIONS = Table.of(
    "key_breaches", table_name="string", constraint="string", violations="bigint"
)

_logger = logging.getLogger(__name__)


def audit(store: Store) -> DataFrame:
    """Check business rules and schema constraints, store both results, and return the rule violation counts.

    All other jobs rely on primary key and NOT NULL constraints, so those violations are also logged as errors.
    """
    rule_counts = count_rule_violations(
        store.events, store.offers, store.users, store.products
    )
    constraint_counts = union_by_name(
        count_constraint_violations(store.read(table), table) for table in SHOP_TABLES
    )
    staged_writes = run_concurrently(
        store.spark,
        partial(store.stage, RULE_VIOLATIONS, rule_counts),
        partial(store.stage, CONSTRAINT_VIOLATIONS, constraint_counts),
    )
    store.publish(replace=staged_writes)
    for table_name, constraint, violations in (
        store.read(CONSTRAINT_VIOLATIONS).filter("violations > 0").collect()
    ):
        _logger.error("%s breaks %s in %d rows", table_name, constraint, violations)
    return store.read(RULE_VIOLATIONS)
