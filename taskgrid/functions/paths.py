"""Path expressions. A path is a nullable array<string> of outline segments, root first."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskgrid.functions.text import col_, strip_ws


def java_quote(text: str) -> str:
    """Quote literal text for a Java regular expression."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def absolute_path(code, separator: str = ".", self_segment: str | None = None) -> Column:
    """Split an absolute outline code into a path.

    The code is stripped; empty gives null. Segments are split on the literal separator, empty
    segments are kept and not trimmed. One trailing ``self_segment`` ("itself") is dropped when
    there are two or more segments: '1.' -> ['1', ''], '1.0.0' -> ['1', '0'], '0' -> ['0'].
    """
    code = strip_ws(code)
    parts = F.split(code, java_quote(separator), -1)
    if self_segment is not None:
        parts = F.when(
            (F.size(parts) >= 2) & (F.element_at(parts, -1) == F.lit(self_segment)),
            F.slice(parts, 1, F.size(parts) - 1),
        ).otherwise(parts)
    return F.when(code.isNull() | (code == F.lit("")), F.lit(None).cast("array<string>")).otherwise(parts)


def join_path(path, joiner: Column | str) -> Column:
    """Join path segments into a task code; a null path gives null."""
    j = F.lit(joiner) if isinstance(joiner, str) else joiner
    p = col_(path)
    return F.when(p.isNotNull(), F.call_function("array_join", p, j))


def proper_prefixes(path) -> Column:
    """Array of the proper prefixes of a path, shortest first ([] for a one-segment or null path)."""
    p = col_(path)
    return F.when(
        p.isNotNull() & (F.size(p) > 1),
        F.transform(F.sequence(F.lit(1), F.size(p) - 1), lambda k: F.slice(p, 1, k)),
    ).otherwise(F.array().cast("array<array<string>>"))


def parent_path(path) -> Column:
    """The path without its last segment; null for null or one-segment paths."""
    p = col_(path)
    return F.when(p.isNotNull() & (F.size(p) > 1), F.slice(p, 1, F.size(p) - 1))
