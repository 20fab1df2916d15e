"""UK postcode expressions: find, format and derive address lookup keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from abodeflow.functions.text import java_quote, strip_ws

# A full UK postcode anywhere in a text; case-insensitive and without word boundaries.
POSTCODE_PATTERN = r"(?iU)[A-Z]{1,2}\d[A-Z\d]?\s*\d[A-Z]{2}"
# A trailing outward code (partial postcode) at the end of an address.
TRAILING_OUTWARD_CODE = r"(?iU)\s*[A-Z]{1,2}\d[A-Z\d]?\s*$"


def format_postcode(col: Column) -> Column:
    """Upper-case and strip; with 5+ characters once spaces are removed, put one space
    before the last three.  Shorter values come back stripped and upper-cased."""
    s = F.upper(strip_ws(col))
    t = F.replace(s, F.lit(" "), F.lit(""))
    n = F.char_length(t)
    return F.when(
        n >= 5, F.concat(F.left(t, n - 3), F.lit(" "), F.right(t, F.lit(3)))
    ).otherwise(s)


def find_postcode(col: Column) -> Column:
    """First postcode-shaped substring, or NULL."""
    return F.nullif(F.regexp_extract(col, POSTCODE_PATTERN, 0), F.lit(""))


def address_key(col: Column, location_name: str | Column = "") -> Column:
    """Lookup key of an address: drop a trailing outward code, then a trailing
    ``, <location name>`` (case-insensitive, the name taken literally).  The name can be a
    column; where it is NULL or empty, nothing more is dropped."""
    key = strip_ws(F.regexp_replace(strip_ws(col), TRAILING_OUTWARD_CODE, ""))
    if isinstance(location_name, Column):
        literally = F.replace(location_name, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
        pattern = F.concat(F.lit(r"(?iU),?\s*\Q"), literally, F.lit(r"\E\s*$"))
        return F.when(location_name != "", strip_ws(F.regexp_replace(key, pattern, F.lit("")))).otherwise(key)
    if location_name:
        pattern = r"(?iU),?\s*" + java_quote(location_name) + r"\s*$"
        key = strip_ws(F.regexp_replace(key, pattern, ""))
    return key
