"""Reports over silver tasks: unit workloads, deadlines, subtrees, ancestry, samples and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskgrid.functions.compose import compose
from taskgrid.functions.paths import proper_prefixes
from taskgrid.functions.text import non_empty, normalize_header, strip_ws
from taskgrid.operators.scan import running_count
from taskgrid.storage import materialize


def lead_unit_task_counts(silver: DataFrame) -> DataFrame:
    """Tasks and distinct documents per effective lead unit (exact text; null and "" excluded)."""
    return (
        silver.filter(non_empty("lead_unit"))
        .groupBy("lead_unit")
        .agg(F.count(F.lit(1)).alias("tasks"), F.countDistinct("doc_id").alias("documents"))
        .select("lead_unit", F.col("tasks").cast("bigint"), F.col("documents").cast("bigint"))
    )


def approx_unit_reach(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct documents per lead unit estimated with HyperLogLog++ (relative error ~rsd)."""
    return (
        silver.filter(non_empty("lead_unit"))
        .groupBy("lead_unit")
        .agg(F.approx_count_distinct("doc_id", rsd).cast("bigint").alias("documents_est"))
    )


def unit_collaboration_pairs(silver: DataFrame) -> DataFrame:
    return (
        silver.filter(non_empty("lead_unit") & non_empty("support_unit"))
        .groupBy("lead_unit", "support_unit")
        .agg(F.count(F.lit(1)).cast("bigint").alias("tasks"))
    )


def _units(cell: str) -> F.Column:
    """The units that a composed cell names: one a line, without bullets, in lower case, each once."""
    names = F.transform(F.split(cell, "\n"), lambda p: normalize_header(F.regexp_replace(strip_ws(p), "^-", "")))
    return F.array_distinct(F.filter(names, lambda n: n != ""))


def named_units(column: str) -> F.Column:
    """The units that a column names, separated by commas, semicolons or line breaks."""
    return _units(compose(F.regexp_replace(column, "[,;\r]", "\n")))


def unit_task_lists(silver: DataFrame) -> DataFrame:
    """One row for each unit, role (lead or support) and task.

    A cell may name several units, separated by commas, semicolons or line breaks.
    """
    cells = {role: compose(F.regexp_replace(f"{role}_unit", "[,;\r]", "\n")) for role in ("lead", "support")}
    roles = F.array(*(F.struct(F.lit(role).alias("role"), _units(role).alias("units")) for role in cells))
    return (
        silver.withColumns(cells)
        .select("*", F.inline(roles))
        .select(F.explode("units").alias("unit"), "role", "doc_id", "row_ord", "task_code", "title", "deliverable", "deadline", "source_file")
    )


DATE_TEXT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def deadline_date(deadline) -> F.Column:
    """The deadline as a date when it is exactly d/m/yyyy (after stripping) and a valid day."""
    t = strip_ws(deadline)
    d = F.regexp_extract(t, DATE_TEXT, 1)
    m = F.regexp_extract(t, DATE_TEXT, 2)
    y = F.regexp_extract(t, DATE_TEXT, 3)
    iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(iso, "yyyy-MM-dd"))


def deadline_month_counts(silver: DataFrame) -> DataFrame:
    month = F.date_format(deadline_date(F.col("deadline")), "yyyy-MM")
    return silver.groupBy(month.alias("month")).agg(F.count(F.lit(1)).cast("bigint").alias("tasks"))


def subtree_sizes(tasks: DataFrame) -> DataFrame:
    """Per task: silver rows of the document whose path has this row's path as a proper prefix.

    ``tasks`` are annotated task rows (with ``path``)."""
    below = (
        tasks.select("doc_id", F.explode(proper_prefixes("path")).alias("path"))
        .groupBy("doc_id", "path")
        .agg(F.count(F.lit(1)).alias("descendants"))
    )
    out = tasks.join(below, ["doc_id", "path"], "left")
    return out.select(
        "doc_id", "row_ord", "task_code", F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants")
    )


def task_ancestry_closure(silver: DataFrame) -> DataFrame:
    """Every (task, ancestor) pair reachable by following parent_code links, with fewest steps.

    The parent of a task is every task of the document whose task_code equals its parent_code.
    Each round extends only the pairs that the previous one found, until there are no new ones,
    and is written out to keep the lineage short. Loops of links end too, as pairs count once.
    """
    nodes = silver.select("doc_id", "row_ord", "task_code", "parent_code")
    edges = (
        nodes.filter(F.col("parent_code").isNotNull())
        .alias("c")
        .join(nodes.alias("p"), (F.col("c.doc_id") == F.col("p.doc_id")) & (F.col("c.parent_code") == F.col("p.task_code")))
        .select(F.col("c.doc_id").alias("doc_id"), F.col("c.row_ord").alias("mid"), F.col("p.row_ord").alias("up"))
    )
    edges = materialize(edges, "ancestry_edges")
    new = found = materialize(
        edges.select(
            "doc_id", F.col("mid").alias("row_ord"), F.col("up").alias("ancestor_row_ord"), F.lit(1).alias("distance")
        ),
        "ancestry_round",
    )
    while not new.isEmpty():
        nxt = (
            new.withColumnRenamed("ancestor_row_ord", "mid")
            .join(edges, ["doc_id", "mid"])
            .select("doc_id", "row_ord", F.col("up").alias("ancestor_row_ord"), (F.col("distance") + 1).alias("distance"))
            .distinct()
        )
        new = materialize(nxt.join(found, ["doc_id", "row_ord", "ancestor_row_ord"], "left_anti"), "ancestry_round")
        found = found.unionByName(new)
    return found.select(
        "doc_id", F.col("row_ord").cast("bigint"), F.col("ancestor_row_ord").cast("bigint"), F.col("distance").cast("int")
    )


def task_breadcrumbs(silver: DataFrame, closure: DataFrame) -> DataFrame:
    """Titles of each task's ancestors from the root down, then its own title."""
    titles = silver.select("doc_id", F.col("row_ord").alias("ancestor_row_ord"), F.col("task_code").alias("_code"),
                           F.col("title").alias("_title"))
    anc = closure.join(titles, ["doc_id", "ancestor_row_ord"])
    per_code = anc.groupBy("doc_id", "row_ord", "_code").agg(
        F.max_by(F.struct("distance", "_title"), F.col("ancestor_row_ord")).alias("_a")
    )
    trails = per_code.groupBy("doc_id", "row_ord").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("_a.distance")).alias("k"), F.col("_a._title").alias("t")))).alias("_l")
    )
    out = silver.select("doc_id", "row_ord", "title").join(trails, ["doc_id", "row_ord"], "left")
    trail = F.concat(
        F.coalesce(F.transform("_l", lambda x: x["t"]), F.array().cast("array<string>")), F.array(F.col("title"))
    )
    return out.select("doc_id", "row_ord", trail.alias("trail"))


def task_code_collisions(silver: DataFrame) -> DataFrame:
    return (
        silver.filter(F.col("task_code").isNotNull())
        .groupBy("doc_id", "task_code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.sort_array(F.collect_list("row_ord")).alias("row_ords"))
        .filter(F.col("n") >= 2)
    )


def order_groups(silver: DataFrame) -> DataFrame:
    """group_ord: rank of the group's first row in the document; pos: rank within the group."""
    gkey = [F.col("group_title").eqNullSafe(F.col("_gt")), F.col("group_code").eqNullSafe(F.col("_gc"))]
    firsts = silver.groupBy("doc_id", "group_title", "group_code").agg(F.min("row_ord").alias("_first"))
    firsts = running_count(firsts, ["doc_id"], ["_first"], F.lit(True), "group_ord", position_col="_first").select(
        F.col("doc_id").alias("_d"), F.col("group_title").alias("_gt"), F.col("group_code").alias("_gc"), "group_ord"
    )
    joined = silver.join(firsts, (F.col("doc_id") == F.col("_d")) & gkey[0] & gkey[1])
    ranked = running_count(joined, ["doc_id", "group_ord"], ["row_ord"], F.lit(True), "pos", position_col="row_ord")
    return ranked.select("doc_id", "row_ord", F.col("group_ord").cast("int"), F.col("pos").cast("int"))


#: Most tasks that one row of gold holds.
GOLD_PART = 10_000


def nest_groups(silver: DataFrame, part_tasks: int = GOLD_PART) -> DataFrame:
    """Gold: the tasks of each document and group, in source order, nested in ``data``.

    Every ``part_tasks`` tasks of a group are one row, numbered by ``part`` from 0. Whole tasks move once, unless
    their group has several parts. ``silver`` is read several times, so it should be a written table.
    """
    rest = [c for c in silver.columns if c not in ("doc_id", "group_title", "group_code", "row_ord")]
    # As fields of one key, a missing title or code equals another missing one.
    rows = silver.select("doc_id", F.struct("group_title", "group_code").alias("_group"), "row_ord", F.struct("row_ord", *rest).alias("_task"))
    keys = ["doc_id", "_group"]
    groups = rows.groupBy(*keys).agg(F.min("row_ord").alias("_first"), F.count("*").alias("_n"))
    groups = materialize(running_count(groups, ["doc_id"], ["_first"], F.lit(True), "group_ord", position_col="_first"), "groups")
    data = F.sort_array(F.collect_list("_task")).alias("data")
    # There is at most one such group for every part_tasks tasks.
    large = F.broadcast(groups.filter(F.col("_n") > part_tasks).select(*keys, "group_ord"))
    whole = rows.join(large, keys, "left_anti").repartition(*keys).groupBy(*keys).agg(data).withColumn("part", F.lit(0))
    whole = whole.join(groups.select(*keys, "group_ord"), keys)
    split = running_count(rows.join(large, keys), keys, ["row_ord"], F.lit(True), "pos", position_col="row_ord")
    split = split.withColumn("part", F.floor((F.col("pos") - 1) / part_tasks).cast("int")).groupBy(*keys, "group_ord", "part").agg(data)
    return whole.unionByName(split).select("doc_id", F.col("group_ord").cast("int"), "part", "_group.*", "data")


def review_sample(silver: DataFrame, k: int = 5, seed: int = 0, salts: int = 64) -> DataFrame:
    """min(k, n) uniformly random tasks per document, reproducible for a seed.

    Each row gets a pseudo-random key hashed from the seed and its key (independent of how the
    data is partitioned); the k smallest keys per document win. The top-k runs in two
    rounds (per document and salt, then per document over at most salts*k candidates) so a very
    large document is never sorted in one task.
    """
    r = silver.withColumn("_u", F.xxhash64(F.lit(seed), "doc_id", "row_ord")).withColumn("_salt", F.pmod(F.hash("row_ord"), F.lit(salts)))
    w1 = Window.partitionBy("doc_id", "_salt").orderBy("_u", "row_ord")
    cand = r.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k)
    w2 = Window.partitionBy("doc_id").orderBy("_u", "row_ord")
    out = cand.withColumn("_r2", F.row_number().over(w2)).filter(F.col("_r2") <= k)
    return out.select(*silver.columns)
