"""Typed access to JSON record values.

Topic values are bytes holding one JSON object. A field counts only when it
has the expected JSON type: a number where text is expected, or text where a
number is expected, is treated as absent, like a missing field or ``null``.
Values are parsed once into a VARIANT and each field is read with a type
check, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def text_of(value: Column) -> Column:
    """The UTF-8 text of a binary value, null when it is not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def object_of(value: Column) -> Column:
    """Parse binary holding a JSON object into a VARIANT.

    Null when the bytes are not UTF-8, the text is not JSON, or the JSON is not
    an object.
    """
    return object_of_text(text_of(value))


def object_of_text(text: Column) -> Column:
    """Parse text that is exactly one JSON object into a VARIANT, null otherwise.

    The parser stops after the first value, whatever follows. The text is
    therefore read as the first element of an array whose second is the text's
    hash: only a text that is one whole value leaves the hash in that place.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.transform(F.array(pair), lambda p: F.when(F.try_variant_get(p, "$[1]", "bigint") == mark, F.variant_get(p, "$[0]", "variant")))
    return F.when(text.rlike(r"^\s*\{"), whole[0])


def _field(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def kind(v: Column, path: str) -> Column:
    """The JSON type of a field as Spark names it (STRING, BIGINT, ...)."""
    return F.schema_of_variant(_field(v, path))


def get_text(v: Column, path: str) -> Column:
    """A text field, null when absent, null or not a JSON string."""
    return F.when(kind(v, path) == "STRING", F.variant_get(v, path, "string"))


def get_int(v: Column, path: str) -> Column:
    """An integer field as BIGINT, null when absent, null or not a JSON integer."""
    return F.when(kind(v, path).isin(*INTEGER_TYPES), F.try_variant_get(v, path, "bigint"))


def get_number(v: Column, path: str) -> Column:
    """A numeric field as DOUBLE, null when absent, null or not a JSON number."""
    k = kind(v, path)
    is_number = k.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, path, "double"))


def get_text_array(v: Column, path: str) -> Column:
    """An array field as ARRAY<STRING>, null when absent, null or not an array.

    Text elements are kept as they are; elements of other JSON types become
    their JSON text.
    """
    return F.when(kind(v, path).startswith("ARRAY"), F.try_variant_get(v, path, "array<string>"))


def has_object(v: Column, path: str) -> Column:
    """True when the field is a JSON object."""
    return F.coalesce(kind(v, path).startswith("OBJECT"), F.lit(False))
