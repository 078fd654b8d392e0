"""Filters URLs by host and path rules, and by the templates that paths of a host follow.

Rules decide the URLs they fit. For the others, each host's paths form a tree that grows from its root:
below each branch, segments with enough URLs become branches of their own, and the others share a
wildcard. URLs decided by rules are the labels: a template's share of blocked URLs is its impurity.
Sibling branches whose shares don't differ statistically are merged. Shares are smoothed towards one
half, so a template needs evidence from its own host; templates over ``MAX_BLOCKED`` are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskgrid.llm.ordering import broadcast_if_small
from taskgrid.storage import materialize

#: Rules in the form host/path with their verdicts; they fit the host and all its subdomains.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: A segment with so many URLs below its parent is a branch.
MIN_URLS = 10
#: What lies below this many segments counts as one last segment.
MAX_LEVELS = 16
#: Labelled URLs that the smoothing counts as much as.
PRIOR_URLS = 10.0
MAX_BLOCKED = 0.8
#: Standard errors within which sibling branches count as alike.
ALIKE_ERRORS = 2.0


def _rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of rule and verdict."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        host, _, path = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit(f".{host}")) & F.startswith("path", F.lit(f"/{path}"))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def split_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Host, path, path segments and fitting rule of each URL in ``pages`` (page_id, url)."""
    rest = F.regexp_extract("url", r"^(?s:.*?)://(?s:(.*))$", 1)
    host = F.translate(
        F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return (
        pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
        .withColumn("fits", _rule(rules))
        .withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != ""))
    )


def add_templates(urls: DataFrame) -> DataFrame:
    """Replace each URL's variable segments by wildcards: adds ``template``.

    Each round grows all trees by one level. It ends where no branch has a frequent segment below it.
    """
    deep = F.array_append(F.slice("segments", 1, MAX_LEVELS), F.array_join(F.slice("segments", MAX_LEVELS + 1, 2**31 - 1), "/"))
    segments = F.when(F.size("segments") > MAX_LEVELS, deep).otherwise(F.col("segments"))
    grown = urls.withColumns({"segments": segments, "branch": F.array().cast("array<string>")})
    for level in range(MAX_LEVELS + 1):
        here = F.get("segments", F.lit(level))
        counts = grown.groupBy("host", "branch", here.alias("segment")).count()
        frequent = materialize(counts.filter((F.col("count") >= MIN_URLS) & F.col("segment").isNotNull()).drop("count"), "branches")
        if frequent.isEmpty():
            break
        same = (grown["host"] == frequent["host"]) & (grown["branch"] == frequent["branch"]) & (here == F.col("segment"))
        step = F.when(here.isNotNull(), F.array_append(grown["branch"], F.coalesce("segment", F.lit("*")))).otherwise(grown["branch"])
        joined = grown.join(broadcast_if_small(frequent), same, "left")
        grown = materialize(joined.select(*(grown[c] for c in grown.columns if c != "branch"), step.alias("branch")), "url_branches")
    rest = F.array_repeat(F.lit("*"), F.size("segments") - F.size("branch"))
    return grown.withColumn("template", F.array_join(F.concat("branch", rest), "/")).drop("segments", "branch")


def reject_templates(urls: DataFrame) -> DataFrame:
    """The templates of each host (host, template) whose smoothed share of blocked URLs is too high."""
    blocked = F.sum((F.col("fits.verdict") == "block").cast("double"))
    stats = urls.groupBy("host", "template").agg(F.count("fits").alias("labelled"), F.coalesce(blocked, F.lit(0.0)).alias("blocked"))
    # Siblings differ only in their last fixed segment.
    siblings = Window.partitionBy("host", F.regexp_replace("template", r"[^/*]+((?:/\*)*)$", "*$1"))
    n, pooled_n = F.col("labelled"), F.sum("labelled").over(siblings)
    pooled = F.try_divide(F.sum("blocked").over(siblings), pooled_n)
    error = F.sqrt(F.try_divide(pooled * (1 - pooled), n))
    alike = F.abs(F.try_divide("blocked", n) - pooled) <= ALIKE_ERRORS * error
    merged = stats.select(
        "host",
        "template",
        F.when(alike, pooled_n).otherwise(n).alias("n"),
        F.when(alike, pooled * pooled_n).otherwise(F.col("blocked")).alias("bad"),
    )
    share = (F.col("bad") + PRIOR_URLS / 2) / (F.col("n") + PRIOR_URLS)
    return merged.filter(share > MAX_BLOCKED).select("host", "template")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Judge the URL of each row of ``pages`` (page_id, url).

    One row per input row: page_id, host, path, rule (null if none fits), verdict ("allow" or
    "block") and template. A null URL or one without "://" has an empty host and path and is judged
    like any other. Repeated rows are judged alike, and each counts for its template.
    """
    urls = materialize(add_templates(split_urls(pages, rules)), "url_templates")
    rejected = reject_templates(urls).withColumn("rejected", F.lit("block"))
    return urls.join(broadcast_if_small(rejected), ["host", "template"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", "rejected", F.lit("allow")).alias("verdict"),
        "template",
    )


def filter_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url"))
