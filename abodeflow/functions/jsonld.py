"""JSON-LD expressions.

Values are read with ``get_json_object`` (strings unquoted, numbers as written, lists and
objects as compact JSON with key order kept); types are told apart with the VARIANT type
(``schema_of_variant``), which keeps number ``0`` apart from string ``"0"``.
``try_parse_json`` also rejects malformed text and repeated keys, so a block that fails
it is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LISTING_TYPE = "RealEstateListing"

# A number outside strings, after anything else that follows the number before it.
NUMBER_IN_JSON = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def parse_whole_json(text: Column) -> Column:
    """``text`` as VARIANT if all of it is one JSON value, else NULL.

    The parser stops after the first value, so text after it is found by parsing ``text``
    inside a list and inside an object as well; what follows can't complete both.
    """
    inside_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    inside_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(inside_list.isNotNull() & inside_object.isNotNull(), F.try_parse_json(text))


def listing_jsonld(scripts: Column) -> Column:
    """First script body that parses as an object whose top-level ``@type`` is the string
    ``RealEstateListing``; NULL when none qualifies."""
    return F.get(
        F.filter(
            scripts,
            lambda s: F.try_variant_get(parse_whole_json(s), '$["@type"]', "string")
            == F.lit(LISTING_TYPE),
        ),
        0,
    )


def json_kind(variant: Column, path: str) -> Column:
    """Type name of the value at ``path`` (``OBJECT<..>``, ``ARRAY<..>``, ``STRING``,
    ``BIGINT``, ``VOID`` for JSON null, ...); NULL when the key is missing."""
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def json_text(json: Column, path: str) -> Column:
    """Value at ``path`` as text: strings unquoted, numbers as written in ``json``, lists
    and objects as compact JSON; NULL for JSON null or a missing key."""
    value = F.get_json_object(json, path)
    return F.when(value.rlike("^-?[0-9]"), F.get_json_object(quote_numbers(json), path)).otherwise(value)


def quote_numbers(json: Column) -> Column:
    """``json`` with every number as a string, which keeps its digits as they are written."""
    return F.regexp_replace(json, NUMBER_IN_JSON, '$1"$2"')


def is_object_kind(kind: Column) -> Column:
    return kind.startswith("OBJECT")


def is_array_kind(kind: Column) -> Column:
    return kind.startswith("ARRAY")


NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def truthy_text(kind: Column, text: Column) -> Column:
    """The value's text when it is truthy (non-zero number, non-empty string, list or
    object, true), else NULL.  ``true`` renders as ``True``."""
    numeric = kind.isin(*NUMERIC_KINDS) | kind.startswith("DECIMAL")
    return (
        F.when(kind == "STRING", F.when(text != "", text))
        .when(kind == "BOOLEAN", F.when(text == "true", F.lit("True")))
        .when(numeric, F.when(text.try_cast("double") != 0, text))
        .when(is_array_kind(kind), F.when(text != "[]", text))
        .when(is_object_kind(kind), F.when(text != "{}", text))
    )
