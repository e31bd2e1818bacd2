"""Permissive JSON decoding of message payloads.

A payload is read as UTF-8 text and parsed as one JSON object under a fixed
schema.  Bad input never raises: invalid UTF-8, empty or non-JSON text and
JSON that is not an object give a null struct; a field of the wrong JSON type
gives a null field (a quoted number in a number field, a fraction or exponent
in an integer field), and a non-text value in a text field gives its JSON
text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number written as text: optional sign, digits with an optional
# point (or a point and digits), an optional exponent, white space around.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def payload_text(value: Column) -> Column:
    """Binary payload as text; null unless it is valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


JSON_SPACE = " \t\n\r"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse text as exactly one JSON object; null when it is anything else.

    ``from_json`` reads the first value of a text and ignores what follows.
    Read as the only element of an array, an object followed by more text
    gives another number of elements or none.  Text that closes that array
    itself has a ``]``; it must also hold as the value of an object.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), STRICT)
    wrapped = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", STRICT)
    ends = text.endswith("}") | F.rtrim(text, F.lit(JSON_SPACE)).endswith("}")
    whole = ends & (~text.contains("]") | wrapped["v"].isNotNull())
    # The lambda binds the parsed array, so that it is parsed once.
    only = F.transform(F.array(listed), lambda a: F.when(F.size(a) == 1, a[0]))[0]
    return F.when(whole, only)


def decode_payload(value: Column, schema: T.StructType) -> Column:
    """Binary message value to a struct under ``schema`` (null when unusable)."""
    return parse_object(payload_text(value), schema)


def decimal_text_to_double(text: Column) -> Column:
    """A decimal number written as text to a double; anything else, and a number
    too large for a double, is null."""
    return F.when(text.rlike(DECIMAL_TEXT), finite(F.trim(text).try_cast("double")))


def finite(x: Column) -> Column:
    """``x``, or null where it is NaN or infinite."""
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def object_keys(text: Column) -> Column:
    """Keys of a JSON object; null when the text does not begin with one."""
    return F.json_object_keys(text)
