"""Customer message templates and prompts for the copywriting model.

The expressions read the columns ``name``, ``product_name``, ``category``, ``message_type`` and
``discount_applied``. A null name indicates an unknown user or product.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from winback.domain import DISCOUNT
from winback.functions.numbers import format_plain_decimal
from winback.functions.text import render_template

# Fallback messages for when there is no model response, and the subject line used for all emails.
DISCOUNT_MESSAGE_TEMPLATE = (
    "Hi {name}! 🎉 Great news — we're offering you an exclusive {discount}% discount on {product}! "
    "This offer won't last long, so grab it before it's gone. Shop now and save!"
)
NUDGE_MESSAGE_TEMPLATE = (
    "Hi {name}! 👋 We noticed you were checking out {product}. "
    "It's one of our most popular picks — loved for its quality and value. "
    "Don't miss out, come back and complete your order today!"
)
EMAIL_SUBJECT_TEMPLATE = "🛒 {name}, your {product} is waiting!"

# User prompts, rendered per offer.
DISCOUNT_USER_PROMPT = (
    "Customer name: {name}\nProduct: {product} (Category: {category})\n"
    "Discount: {discount}% off\nWrite a discount offer message."
)
NUDGE_USER_PROMPT = (
    "Customer name: {name}\nProduct: {product} (Category: {category})\n"
    "Write a nudge message highlighting the product benefits."
)

# System prompts.
_BASE_SYSTEM_PROMPT = (
    "You write warm, convincing messages that bring shoppers back to an online shop. "
    "Use at most four sentences of plain text, without markdown. "
    "Greet the customer by first name and name the product. "
)
DISCOUNT_SYSTEM_PROMPT = _BASE_SYSTEM_PROMPT + (
    "State the exact discount percentage, say that it ends soon, and close by asking them to order."
)
NUDGE_SYSTEM_PROMPT = _BASE_SYSTEM_PROMPT + (
    "Say what makes the product worth having and gently invite them back. Do not mention any discount."
)


def template_message() -> Column:
    """Render the standard discount or nudge message."""
    return _render_by_message_type(DISCOUNT_MESSAGE_TEMPLATE, NUDGE_MESSAGE_TEMPLATE)


def system_prompt() -> Column:
    """Return the system prompt for the offer's message type."""
    return _render_by_message_type(DISCOUNT_SYSTEM_PROMPT, NUDGE_SYSTEM_PROMPT)


def user_prompt() -> Column:
    """Render the user prompt for an offer."""
    return _render_by_message_type(DISCOUNT_USER_PROMPT, NUDGE_USER_PROMPT)


def email_subject() -> Column:
    """Render the email subject line for an offer."""
    return render_template(
        EMAIL_SUBJECT_TEMPLATE,
        {
            "name": _col_or_default("name", "Customer"),
            "product": _col_or_default("product_name", "product"),
        },
    )


def _render_by_message_type(discount_template: str, nudge_template: str) -> Column:
    values = {
        "name": _col_or_default("name", "Customer"),
        "product": _col_or_default("product_name", "our product"),
        "category": _col_or_default("category", ""),
        "discount": format_plain_decimal(_col_or_default("discount_applied", 0.0)),
    }
    is_discount = col("message_type") == DISCOUNT
    return when(is_discount, render_template(discount_template, values)).otherwise(
        render_template(nudge_template, values)
    )


def _col_or_default(column: str, default: str | float) -> Column:
    return coalesce(col(column), lit(default))
