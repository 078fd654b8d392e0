"""Numbering schemes: reading codes into paths, scoring and choosing a scheme per document,
numbering flat documents and making repeated paths distinct."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskgrid.config import BUILTIN_PROFILES, Profile
from taskgrid.functions.paths import absolute_path
from taskgrid.functions.text import strip_ws
from taskgrid.operators.scan import running_count
from taskgrid.storage import materialize

PATH_TYPE = "array<string>"


class UnsupportedProfileError(ValueError):
    """A numbering scheme names a parser kind this library cannot run."""


def path_col_name(profile: Profile) -> str:
    return "_path__" + profile.key


def java_level_pattern(pattern: str) -> str:
    """A level pattern as a Java regex with Python semantics: Unicode classes, anchored at the start."""
    pattern = pattern.replace("(?P<", "(?<")
    return "(?U)^(?:" + pattern + ")"


def check_profile(profile: Profile) -> None:
    """Raise UnsupportedProfileError for a scheme that cannot be run."""
    if profile.parser == "absolute":
        if not profile.separator:
            raise UnsupportedProfileError(f"scheme {profile.name!r} has an empty separator")
        return
    if profile.parser == "relative":
        for p in profile.level_patterns:
            try:
                if re.compile(p).groups < 1:
                    raise UnsupportedProfileError(f"scheme {profile.name!r}: pattern {p!r} has no group")
            except re.error as exc:
                raise UnsupportedProfileError(f"scheme {profile.name!r}: bad pattern {p!r}") from exc
        if not profile.level_patterns:
            raise UnsupportedProfileError(f"scheme {profile.name!r} has no level patterns")
        return
    raise UnsupportedProfileError(f"scheme {profile.name!r} has unsupported parser {profile.parser!r}")


def split_supported(profiles: Sequence[Profile]) -> tuple[list[Profile], list[tuple[Profile, str]]]:
    ok, bad = [], []
    for p in profiles:
        try:
            check_profile(p)
            ok.append(p)
        except UnsupportedProfileError as exc:
            bad.append((p, str(exc)))
    return ok, bad


def add_relative_path(
    df: DataFrame,
    code: Column,
    patterns: Sequence[str],
    out_col: str,
    key: str = "doc_id",
    pos: str = "row_ord",
) -> DataFrame:
    """Paths from relative outline markers, in ``pos`` order per ``key``.

    The first pattern that matches the stripped code sets the level k and its first group the
    segment. A level-k row is readable when the outline above it is open to level k-1; it then
    replaces the stack from level k down. Unreadable rows get null and leave the stack as it is.

    The stack is unrolled by level: g1 counts readable level-1 rows; gk counts readable level-k
    rows within the current (g1..gk-1) group, and a level-k row is readable iff g(k-1) > 0. Its
    path is the path of the row that opened its (g1..gk-1) group plus its own segment.
    """
    text = strip_ws(F.coalesce(code, F.lit("")))
    jp = [java_level_pattern(p) for p in patterns]
    level = F.lit(0)
    seg = F.lit(None).cast("string")
    for k in range(len(jp), 0, -1):
        hit = text.rlike(jp[k - 1])
        level = F.when(hit, F.lit(k)).otherwise(level)
        seg = F.when(hit, F.regexp_extract(text, jp[k - 1], 1)).otherwise(seg)
    tmp = f"{out_col}__"
    df = df.withColumn(tmp + "lvl", level).withColumn(tmp + "seg", seg)
    gs: list[str] = []
    for k in range(1, len(jp) + 1):
        valid = F.col(tmp + "lvl") == F.lit(k)
        if gs:
            valid = valid & (F.col(gs[-1]) > F.lit(0))
        df = df.withColumn(f"{tmp}v{k}", valid)
        if k < len(jp):
            df = running_count(df, [key, *gs], [pos], F.col(f"{tmp}v{k}"), f"{tmp}g{k}", position_col=pos)
            gs.append(f"{tmp}g{k}")
    df = df.withColumn(out_col, F.when(F.col(tmp + "v1"), F.array(F.col(tmp + "seg"))).cast(PATH_TYPE))
    for k in range(2, len(jp) + 1):
        # Rows of other levels have no opener; keys of their own keep them from piling up on one.
        at = F.when(F.col(f"{tmp}v{k}"), F.col(gs[k - 2])).otherwise(-F.col(pos))
        keys = [key, *gs[: k - 2], tmp + "at"]
        opener = df.filter(F.col(f"{tmp}v{k - 1}")).withColumn(tmp + "at", F.col(gs[k - 2]))
        opener = opener.select(*keys, F.col(out_col).alias(tmp + "up"))
        df = df.withColumn(tmp + "at", at).join(opener, keys, "left").withColumn(
            out_col,
            F.when(F.col(f"{tmp}v{k}"), F.concat(F.col(tmp + "up"), F.array(F.col(tmp + "seg")))).otherwise(
                F.col(out_col)
            ),
        ).drop(tmp + "up", tmp + "at")
    drop = [tmp + "lvl", tmp + "seg"] + [f"{tmp}v{k}" for k in range(1, len(jp) + 1)] + gs
    return df.drop(*drop)


def add_profile_path(df: DataFrame, profile: Profile, out_col: str | None = None) -> DataFrame:
    """Add the path column of one numbering scheme to bronze rows."""
    check_profile(profile)
    out_col = out_col or path_col_name(profile)
    code = F.col(profile.code_field)
    if profile.parser == "absolute":
        return df.withColumn(out_col, absolute_path(code, profile.separator, profile.self_segment))
    return add_relative_path(df, code, profile.level_patterns, out_col)


def add_profile_paths(df: DataFrame, profiles: Sequence[Profile]) -> DataFrame:
    """Add every scheme's path column.

    Relative schemes run ordered scans that read their input twice, so ``df`` should be a written
    table. What one of them gives is written out before the next, which keeps the lineage flat."""
    relative = [p for p in profiles if p.parser != "absolute"]
    for place, p in enumerate(relative):
        df = add_profile_path(materialize(df, "paths_input") if place else df, p)
    for p in profiles:
        if p.parser == "absolute":
            df = add_profile_path(df, p)
    return df


def long_paths(df: DataFrame, profiles: Sequence[Profile]) -> DataFrame:
    """Unpivot per-scheme path columns into (doc_id, row_ord, profile, path)."""
    parts = [
        F.struct(F.lit(p.name).alias("profile"), F.col(path_col_name(p)).alias("path")) for p in profiles
    ]
    return df.select("doc_id", "row_ord", F.explode(F.array(*parts)).alias("_pp")).select(
        "doc_id", "row_ord", "_pp.profile", "_pp.path"
    )


def score_columns(profiles: Sequence[Profile]) -> list[Column]:
    """Per-document aggregates: paths of two or more segments, and readable paths, per scheme."""
    out = []
    for p in profiles:
        c = F.col(path_col_name(p))
        out.append(F.count_if(F.size(c) >= 2).alias("_score__" + p.key))
        out.append(F.count(c).alias("_npaths__" + p.key))
    return out


def choose_profile(profiles: Sequence[Profile]) -> Column:
    """Best score wins; ties and all-zero scores go to the earliest candidate."""
    cands = [
        F.struct(
            F.col("_score__" + p.key).alias("score"),
            F.lit(-place).alias("place"),
            F.lit(p.name).alias("name"),
            F.lit(p.key).alias("key"),
        )
        for place, p in enumerate(profiles)
    ]
    return F.array_max(F.array(*cands))


def score_profiles(bronze_with_paths: DataFrame, profiles: Sequence[Profile]) -> DataFrame:
    """One row per document and scheme: rows whose path has two or more segments."""
    agg = bronze_with_paths.groupBy("doc_id").agg(*score_columns(profiles))
    parts = [
        F.struct(
            F.lit(p.name).alias("profile"),
            F.lit(p.rank).alias("rank"),
            F.col("_score__" + p.key).cast("bigint").alias("score"),
        )
        for p in profiles
    ]
    return agg.select("doc_id", F.explode(F.array(*parts)).alias("_s")).select(
        "doc_id", "_s.profile", "_s.rank", "_s.score"
    )


def detect_profile(bronze_with_paths: DataFrame, profiles: Sequence[Profile] = BUILTIN_PROFILES) -> DataFrame:
    """One row per document: the chosen scheme and its score."""
    agg = bronze_with_paths.groupBy("doc_id").agg(*score_columns(profiles))
    best = choose_profile(profiles)
    return agg.select("doc_id", best["name"].alias("profile"), best["score"].cast("bigint").alias("score"))


def suffix_copy(path: Column, copy_no: Column) -> Column:
    """Append the copy suffix to the last segment: 'a'..'z' for copies 1-26, then the number."""
    suffix = F.when(copy_no <= 26, F.char(F.lit(96) + copy_no)).otherwise(copy_no.cast("string"))
    last = F.concat(F.element_at(path, -1), suffix)
    return F.concat(F.slice(path, 1, F.size(path) - 1), F.array(last))


def dedupe_paths(df: DataFrame, path_col: str = "path", out_col: str = "path") -> DataFrame:
    """Make repeated paths distinct within a document.

    Every copy of a path held by two or more rows gets a suffix on its last segment, in row_ord
    order. Descendants are not renamed and new paths are not checked against existing ones.
    Adds ``is_renamed`` and keeps the original path in ``orig_path``. ``df`` is read twice, so it should be a
    written table; which rows are copies is written out too.
    """
    counts = (
        df.filter(F.col(path_col).isNotNull())
        .groupBy("doc_id", path_col)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") >= 2)
    )
    joined = materialize(df.join(counts, ["doc_id", path_col], "left"), "path_copies").withColumn("orig_path", F.col(path_col))
    dup = joined.filter(F.col("_copies").isNotNull())
    dup = running_count(dup, ["doc_id", path_col], ["row_ord"], F.lit(True), "_copy_no", position_col="row_ord")
    dup = dup.withColumn(out_col, suffix_copy(F.col(path_col), F.col("_copy_no"))).withColumn(
        "is_renamed", F.lit(True)
    )
    keep = joined.filter(F.col("_copies").isNull()).withColumn(out_col, F.col(path_col)).withColumn(
        "is_renamed", F.lit(False)
    )
    return dup.drop("_copies", "_copy_no").unionByName(keep.drop("_copies"))
