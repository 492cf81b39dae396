"""Validate sent messages against the content rules in the language model's prompt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    replace,
    size,
    when,
)

from winback.domain import DISCOUNT
from winback.operators.behaviour import with_details

MAX_SENTENCES = 4

_FIRST_WORD = r"[^ \t\n\r]+"
_PERCENTAGE = r"(?<![0-9])([0-9]++(?:\.[0-9]++)?)%"
_SENTENCE_END = r"[.!?](?=[ \t\n\r]|\z)"
_MARKDOWN = r"[*`]|\A#|\n#"


def audit_messages(
    sent_offers: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return per-rule results and an overall ``passed`` flag for each message with non-null text.

    A message must contain the customer's first name and the product name; these checks are null for an unknown
    customer or product. Excluding the product name, it must state exactly the applied discount (none for a nudge)
    and have at most four sentences with no Markdown.
    """
    text = col("message_text")
    stripped_text = col("wording")
    percentages = regexp_extract_all(stripped_text, lit(_PERCENTAGE)).cast(
        "array<double>"
    )
    discount_matches = (size(percentages) > 0) & forall(
        percentages, lambda pct: pct == col("discount_applied")
    )
    omits_discount = (size(percentages) == 0) & ~stripped_text.rlike("(?i)discount")
    checks = {
        "names_customer": text.contains(regexp_substr("name", lit(_FIRST_WORD))),
        "names_product": text.contains(col("product_name")),
        "discount_ok": when(
            col("message_type") == DISCOUNT, discount_matches
        ).otherwise(omits_discount),
        "sentences": regexp_count(stripped_text, lit(_SENTENCE_END)),
        "has_markdown": stripped_text.rlike(_MARKDOWN),
    }
    is_valid_format = (col("sentences") <= MAX_SENTENCES) & ~col("has_markdown")
    messages = with_details(
        sent_offers.filter(text.isNotNull()), users, products, "left"
    )
    checked = messages.withColumn(
        "wording", coalesce(replace(text, "product_name"), text)
    ).withColumns(checks)
    passed = least("names_customer", "names_product", "discount_ok", is_valid_format)
    return checked.select("offer_id", *checks, passed.alias("passed"))
