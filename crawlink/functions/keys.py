"""Link-key expressions.

Each half of a link key is an integer or a text value, and ``14`` must differ from ``"14"``. Both
halves are therefore kept as the compact JSON literal of the value in a string column: integers
as plain digits, text as a quoted JSON string. String equality on the literals is then the
equality of the values, and a join on them needs no special type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer as the line format writes it: ASCII digits, an optional sign, surrounding spaces.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# Text that stands in JSON as it is: printable ASCII without quotes and backslashes.
PLAIN_TEXT = r"^[ !#-\[\]-~]*\z"


def json_string(text: Column) -> Column:
    """The JSON string literal of a text column, quotes and escapes included. Text without anything to
    escape, the bulk of it, is only put in quotes."""
    quoted = F.concat(F.lit('"'), text, F.lit('"'))
    return F.when(text.rlike(PLAIN_TEXT), quoted).otherwise(F.to_json(text.cast("variant")))


def integer_or_text_key(text: Column) -> Column:
    """Key literal of a key half written as text: ASCII digits with an optional sign and
    surrounding spaces, within 64 bits, become the plain integer (``007`` and ``+7`` give ``7``);
    anything else, the empty text included, stays a quoted JSON string of the text unchanged. An
    integer in its plain form, the bulk of them, is taken as it is."""
    plain = F.when(text.try_cast("bigint").cast("string") == text, text)
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    parsed = F.when(text.rlike(INTEGER_TEXT), trimmed.try_cast("bigint"))
    return F.coalesce(plain, parsed.cast("string"), json_string(text))


def variant_key(value: Column) -> Column:
    """Key literal of a JSON value read as VARIANT: compact JSON text, JSON null as SQL null."""
    return F.when(~F.is_variant_null(value), F.to_json(value))


def is_integer_key(key: Column) -> Column:
    """True when a key literal holds an integer (possibly negative)."""
    return key.rlike(r"^-?[0-9]+$")


def key_text(key: Column) -> Column:
    """The value of a key literal as text: digits as they are, a JSON string without its quotes."""
    return F.when(key.startswith('"'), F.variant_get(F.try_parse_json(key), "$", "string")).otherwise(key)
