"""Column expressions for message bytes and JSON text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def raw_text(value: Column) -> Column:
    """The message bytes as a string, bytes unchanged (may hold invalid UTF-8)."""
    return value.cast("string")


def is_valid_utf8(value: Column) -> Column:
    """True when the bytes are valid UTF-8; NULL for a NULL value."""
    return F.is_valid_utf8(raw_text(value))


def lossy_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence by U+FFFD."""
    return F.make_valid_utf8(raw_text(value))


def strict_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8; NULL when they are NULL or not valid UTF-8."""
    text = raw_text(value)
    return F.when(F.is_valid_utf8(text), text)


# Standard JSON only: Spark's reader otherwise accepts single-quoted strings
# and NaN or Infinity tokens.  Permissive: a bad record gives NULL fields.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
               "allowNonNumericNumbers": "false"}


def quote_numbers(text: Column, fields: list[str]) -> Column:
    """The JSON text with the numbers of the named fields written as strings.
    Spark's reader would rewrite them as text (``1E2`` as ``100.0``); as strings
    they stay as sent.  Inside strings nothing matches, as quotes are escaped
    there, and only a whole valid number does, so no bad record becomes valid."""
    member = rf'("(?:{"|".join(fields)})"[ \t\n\r]*:[ \t\n\r]*)'
    number = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \t\n\r]*[,}])"
    return F.regexp_replace(text, member + number, '$1"$2"')


def json_object(text: Column, schema) -> Column:
    """An array that holds the text's one JSON object; NULL or without exactly
    one element for anything else.  Read as an element of a list, an object
    cannot be followed by further text, which Spark's reader would ignore."""
    one = F.when(F.ltrim(text, F.lit(" \t\n\r")).startswith("{"), F.concat(F.lit("["), text, F.lit("]")))
    return F.from_json(one, schema, STRICT_JSON)


def is_json_object(text: Column) -> Column:
    """True when the text holds one JSON object and nothing else."""
    return F.coalesce(F.size(json_object(text, "array<struct<transaction_id: string>>")) == 1, F.lit(False))


# White space as Unicode defines it: ASCII blanks and line breaks, the
# information separators, NEL, no-break space, and the Unicode space separators.
WHITE_SPACE = (r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029"
               r"\u202f\u205f\u3000]")


def trim_space(text: Column) -> Column:
    """Strip leading and trailing white space."""
    return F.regexp_replace(text, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def is_blank(text: Column) -> Column:
    """True for NULL, empty or all-white-space text."""
    return text.isNull() | (trim_space(text) == F.lit(""))
