"""Secret scanning: a trigram index selects candidate documents for each rule, and its regex runs only on those."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    concat,
    length,
    lit,
    regexp_extract,
    sort_array,
    transform,
    when,
)

from winback.functions.records import make_struct
from winback.llm import trigram_index
from winback.llm.corpus import sanitize_text, with_lookup
from winback.llm.expressions import let, extract_match_spans
from winback.plans.execution import materialize

# Broadcast up to this many 8-byte candidate bitmaps; above that, fall back to a shuffle join.
MOST_BROADCAST_BITMAPS = 4_000_000


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Attributes:
        pattern: a regex with the same semantics in Java and Python. The reported span is the full match.
        min_length: drop a match if capture group ``measured_group`` (0 for the full match) is shorter than this.
    """

    kind: str
    pattern: str
    min_length: int = 0
    measured_group: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
    # Documented formats of widely used credentials.
    SecretRule(
        "private_key",
        "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\\s]*+-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("github_token", r"(?<!\w)gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_password", r"://[^\s:@/]++:[^\s@/]{3,}+@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a ``spans`` column of ``(kind, start, end)`` in code points, sorted by start and then by rule order.

    Each rule reports its leftmost non-overlapping matches. A rule with no required trigram falls back to a full scan.
    ``index`` is a prebuilt ``trigram_index.build_index`` of the same documents; if omitted, an index is built for the
    trigrams these rules need. Null or empty text has no spans. Rows with the same id, or with a null id, are selected
    as candidates together but verified individually.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := trigram_index.query_for(rule.pattern))
    }
    if not queries:
        return docs.withColumn("spans", _find_verified_spans(rules, {}))
    if index is None:
        index = trigram_index.build_index(
            docs, {t for query in queries.values() for clause in query for t in clause}
        )
    candidates = materialize(
        trigram_index.search(index, list(queries.values())), "candidates"
    )
    if candidates.count() * len(queries) <= MOST_BROADCAST_BITMAPS:
        candidates = broadcast(candidates)

    def build_span_columns(lookup: Column) -> dict[str, Column]:
        is_candidate = {
            rule: trigram_index.is_member(lookup["bitmaps"][i])
            for i, rule in enumerate(queries)
        }
        return {"spans": _find_verified_spans(rules, is_candidate)}

    return with_lookup(docs, trigram_index.segment(), candidates, build_span_columns)


def _find_verified_spans(
    rules: Sequence[SecretRule], is_candidate: dict[SecretRule, Column]
) -> Column:
    def match_rule(text: Column, rule_index: int, rule: SecretRule) -> Column:
        matches = extract_match_spans(text, rule.pattern)
        if rule.min_length:
            matches = F.filter(
                matches,
                lambda match: _measured_length(match["value"], rule) >= rule.min_length,
            )
        spans = transform(
            matches,
            lambda match: make_struct(
                start=match["start"], rule=rule_index, end=match["end"]
            ),
        )
        return when(is_candidate.get(rule, lit(True)), spans).otherwise(array())

    kinds = lit([rule.kind for rule in rules])
    sorted_spans = let(
        sanitize_text(),
        lambda text: sort_array(
            concat(*(match_rule(text, *entry) for entry in enumerate(rules)))
        ),
    )
    return transform(
        sorted_spans,
        lambda span: make_struct(
            kind=kinds[span["rule"]], start=span["start"], end=span["end"]
        ),
    )


def _measured_length(value: Column, rule: SecretRule) -> Column:
    return length(
        regexp_extract(value, rule.pattern, rule.measured_group)
        if rule.measured_group
        else value
    )
