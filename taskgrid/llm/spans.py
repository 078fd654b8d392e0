"""Places of pattern matches in texts, found with SQL functions only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters of context kept before and after a match.
CONTEXT = 16


@dataclass(frozen=True)
class Pattern:
    """A Java regular expression; texts without any of ``needs`` are known not to match it."""

    kind: str
    regex: str
    needs: tuple[str, ...] = ()


def add_matches(texts: DataFrame, patterns: Sequence[Pattern], wanted: Column | None = None) -> DataFrame:
    """Replace ``text`` by ``matches``: what each pattern finds, leftmost first and not overlapping.

    Each match has its kind, number, text, the length of the gap since the one before, and a few
    characters of context. ``wanted``: an array of the kinds to look for in a row; by default all.
    """
    kept = [c for c in texts.columns if c != "text"]
    found, gaps = [], []
    for i, p in enumerate(patterns):
        subject = F.coalesce("text", F.lit(""))
        conditions = [F.lit(True)] if wanted is None else [F.array_contains(wanted, p.kind)]
        if p.needs:
            some = F.lit(False)
            for part in p.needs:
                some |= subject.contains(part)
            conditions.append(some)
        for condition in conditions:
            subject = F.when(condition, subject).otherwise("")
        found.append(F.regexp_extract_all(subject, F.lit(p.regex), F.lit(0)).alias(f"found_{i}"))
        gaps.append(F.when(F.size(f"found_{i}") > 0, F.split("text", p.regex, -1)).alias(f"gaps_{i}"))
    out = texts.select(*kept, "text", *found).select(*kept, *(f"found_{i}" for i in range(len(patterns))), *gaps)

    def describe(i: int, kind: str) -> Column:
        return F.transform(
            f"found_{i}",
            lambda value, at: F.struct(
                F.lit(kind).alias("kind"),
                at.alias("number"),
                value.alias("value"),
                F.length(F.get(f"gaps_{i}", at)).alias("gap"),
                F.right(F.get(f"gaps_{i}", at), F.lit(CONTEXT)).alias("before"),
                F.left(F.get(f"gaps_{i}", at + 1), F.lit(CONTEXT)).alias("after"),
            ),
        )

    return out.select(*kept, F.concat(*(describe(i, p.kind) for i, p in enumerate(patterns))).alias("matches"))


def place_matches(rows: DataFrame, key: str) -> DataFrame:
    """One row per match with ``start`` and ``end`` (exclusive) in characters; ``key`` names the text."""
    matches = rows.select(key, F.inline("matches"))
    so_far = Window.partitionBy(key, "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return matches.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))


def join_spans(spans: Column) -> Column:
    """An ordered array of spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    """How many spans of a kind an array holds."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
