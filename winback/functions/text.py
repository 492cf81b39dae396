"""String templating and trimming, and strict parsing of numbers, dates and timestamps."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, lit, when

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The only accepted input format for each data type.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TYPE_PATTERNS = {
    "int": r"-?[0-9]{1,9}",
    "double": r"-?[0-9]+([.][0-9]+)?",
    "decimal(10,2)": r"-?[0-9]{1,8}([.][0-9]{1,2})?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?",
}


def render_template(template: str, values: Mapping[str, Column]) -> Column:
    """Replace a template's ``{name}`` placeholders with column values, inserted verbatim."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            parts.append(values[name])
    return concat(*parts)


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Return the literal or column that ``key`` maps to, or null if it is not in ``mapping``."""
    (first_key, first_value), *remaining_items = mapping.items()
    case_expr = when(key == first_key, first_value)
    for item_key, value in remaining_items:
        case_expr = case_expr.when(key == item_key, value)
    return case_expr


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def strict_cast(text: Column, data_type: str) -> Column:
    """Cast a string to ``data_type``, returning null unless it fully matches the type's pattern and is a valid value.

    A plain cast would also accept padding, exponents, partial dates and too many decimals.
    """
    if data_type == "string":
        return text
    return when(
        text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
