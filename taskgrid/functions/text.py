"""Text expressions: white space, emptiness, header normalisation and unwrapping of wrapped lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space, as a Java regex class:
# ASCII controls \t..\r, the information separators \x1C..\x1F, NEL and every Unicode separator.
WS = r"[\t-\r\x1C-\x1F\x85\p{Z}]"
# The same characters one by one.
WS_CHARS = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (Unicode-aware, like Python's str.strip)."""
    return F.btrim(col_(c), F.lit(WS_CHARS))


def is_empty(c) -> Column:
    """Null or the empty string; white-space-only text is not empty."""
    c = col_(c)
    return c.isNull() | (c == F.lit(""))


def non_empty(c) -> Column:
    c = col_(c)
    return c.isNotNull() & (c != F.lit(""))


def empty_to_null(c) -> Column:
    c = col_(c)
    return F.when(c != F.lit(""), c)


def normalize_header(c) -> Column:
    """Header text for matching: null as "", stripped, white-space runs collapsed, lower-cased.

    Accents stay as they are; decomposed and composed forms are different texts.
    """
    c = F.coalesce(col_(c), F.lit(""))
    return F.lower(strip_ws(F.regexp_replace(c, f"{WS}+", " ")))


def unwrap_text(c) -> Column:
    """Rejoin lines wrapped by the page layout.

    Lines are stripped; a line starting with an ASCII '-' starts a new line, any other line is
    appended to the previous one after a space. Blank lines vanish, except that a leading blank
    line before a bullet leaves a leading line break. Null and "" pass through.
    """
    c = col_(c)
    joined = F.regexp_replace(c, f"{WS}*\n{WS}*", "\n")
    joined = F.regexp_replace(joined, "\n(?!-)", " ")
    # Most texts have one line only, and trimming is all they need.
    return F.btrim(F.when(F.contains(c, F.lit("\n")), joined).otherwise(c), F.lit(WS_CHARS.replace("\n", "")))
