"""Text helpers: whitespace stripping, joining DOM text nodes, Java regex quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, as Python's str.strip() sees it (the information separators
# U+001C..U+001F are whitespace there but not in Java's White_Space class).
WS = r"[\s\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"(?U)\A{WS}+|{WS}+\z"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (no-break spaces included)."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def collapse_ws(col: Column) -> Column:
    """Turn every run of Unicode whitespace into one space and strip the ends."""
    return strip_ws(F.regexp_replace(col, rf"(?U){WS}+", " "))


def join_text_nodes(nodes: Column, sep: str) -> Column:
    """Strip each text node, drop empty ones and join the rest with ``sep``.

    NULL in, NULL out, so "element absent" stays apart from "element empty".
    """
    stripped = F.transform(nodes, lambda x: strip_ws(x))
    return F.array_join(F.filter(stripped, lambda x: x != ""), sep)


def java_quote(text: str) -> str:
    """Quote ``text`` for a Java regex so every character is literal."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def blank_to_null(col: Column) -> Column:
    """'' becomes NULL, as a saved delimited text file gives it back."""
    return F.when(col != "", col)
