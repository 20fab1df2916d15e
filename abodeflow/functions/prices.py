"""Price text to integer, and price-band lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_price_int(col: Column) -> Column:
    """Remove commas, read as a decimal number and truncate toward zero; anything that is
    not a plain number (currency signs, words, padding, NULL) gives 0."""
    s = F.replace(col, F.lit(","), F.lit(""))
    whole = F.regexp_extract(s, r"^[+-]?\d*", 0)  # digits before the point: exact, where a double rounds
    exact = F.when(~F.lower(s).contains("e"), whole.try_cast("bigint"))
    value = F.when(s.rlike(PLAIN_NUMBER), F.coalesce(exact, s.try_cast("double").try_cast("bigint")))
    return F.coalesce(value, F.lit(0).cast("bigint"))


def band_number(price: Column, breakpoints: Sequence[int | None]) -> Column:
    """1-based number of the band ``[lo, hi)`` holding ``price``; NULL below the first
    breakpoint, above a closed last band, or for a NULL price.  A trailing ``None``
    breakpoint makes the last band open-ended."""
    expr = None
    for i in range(len(breakpoints) - 1):
        lo, hi = breakpoints[i], breakpoints[i + 1]
        cond = price >= F.lit(lo)
        if hi is not None:
            cond = cond & (price < F.lit(hi))
        expr = F.when(cond, F.lit(i + 1)) if expr is None else expr.when(cond, F.lit(i + 1))
    return expr
