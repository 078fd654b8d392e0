"""Task forest operators. An ancestor of a row is any row of the same document whose path is a
proper prefix of its path. Ancestry is resolved by exploding each path into its prefixes and
equi-joining on (doc_id, path); no recursion and no theta join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskgrid.config import FIELDS, INHERITED_FIELDS
from taskgrid.functions.paths import join_path, parent_path, proper_prefixes
from taskgrid.functions.text import is_empty, non_empty


def parent_paths(rows: DataFrame) -> DataFrame:
    """Distinct proper prefixes of every path of a document, with whether a row holds that path."""
    prefixes = rows.select("doc_id", F.explode(proper_prefixes("path")).alias("prefix")).distinct()
    held = rows.filter(F.col("path").isNotNull()).select("doc_id", F.col("path").alias("prefix")).distinct()
    return prefixes.join(held.withColumn("has_row", F.lit(True)), ["doc_id", "prefix"], "left").select(
        "doc_id", "prefix", F.coalesce(F.col("has_row"), F.lit(False)).alias("has_row")
    )


def flag_parents(rows: DataFrame) -> DataFrame:
    """Add ``has_children``: the row's path is a proper prefix of another path of the document."""
    prefixes = (
        rows.select("doc_id", F.explode(proper_prefixes("path")).alias("path"))
        .distinct()
        .withColumn("has_children", F.lit(True))
    )
    out = rows.join(prefixes, ["doc_id", "path"], "left")
    return out.withColumn("has_children", F.coalesce(F.col("has_children"), F.lit(False)))


def field_value(field_name: Column, fields: Sequence[str] = FIELDS) -> Column:
    """The value of the field whose name is in ``field_name`` (a per-row column)."""
    out = F.lit(None).cast("string")
    for f in fields:
        out = F.when(field_name == F.lit(f), F.col(f)).otherwise(out)
    return out


def flag_labels(rows: DataFrame) -> DataFrame:
    """Add ``is_label``: a row with children that is only a group heading, judged on its own values.

    Requires ``has_children``, ``keep_parents``, ``deliverable_field`` and ``has_deliverable_col``.
    """
    deliverable = field_value(F.col("deliverable_field"))
    use_deliverable = F.col("deliverable_field").isNotNull() & F.coalesce(F.col("has_deliverable_col"), F.lit(False))
    label = F.col("has_children") & (
        ~F.col("keep_parents")
        | (is_empty("lead_unit") & is_empty("support_unit"))
        | (use_deliverable & is_empty(deliverable))
    )
    return rows.withColumn("is_label", F.coalesce(label, F.lit(False)))


def resolve_ancestors(rows: DataFrame, inherited: Sequence[str] = INHERITED_FIELDS) -> DataFrame:
    """Inherit shared values, link parents and attach groups in one prefix join.

    Rows with the same parent path have the same ancestors, so these are looked up once for each such
    path: its prefixes (itself included) are joined to one node per (doc_id, path), the values of the row
    with the greatest row_ord on that path, and whether any row on it survives as a task. Requires
    ``has_children``. Per row, over proper ancestors:
      * each inherited field: own non-empty value, else the nearest ancestor's non-empty value,
        else the farthest ancestor's value (null or ""); with no ancestor, the own value;
      * parent_code: code of the longest prefix held by a surviving (non-label) row;
      * group_title: raw title of the node at the first segment (the row itself for a root).
    Adds ``group_title_raw``, ``parent_code`` and ``raw_<field>``, the values as read; rows without a path keep their values.
    """
    depth = F.size("path")
    rows = rows.withColumns({
        "_is_root": depth == 1,
        "_above": F.when(depth > 1, F.slice("path", F.lit(1), depth - 1)).otherwise(F.col("path")),
        "_last": F.when(depth > 1, F.element_at("path", -1)),
    })
    # Of a row without children only a root's title is needed, by the root itself.
    node_vals = F.struct(*[F.when(F.col("has_children"), F.col(f)).alias(f) for f in inherited], F.col("title"))
    nodes = rows.filter(F.col("path").isNotNull() & (F.col("has_children") | F.col("_is_root"))).groupBy("doc_id", "path").agg(
        F.max_by(node_vals, F.col("row_ord")).alias("_node"),
        F.bool_or(~F.col("is_label")).alias("_has_task"),
    )
    nodes = nodes.withColumnRenamed("path", "_prefix")
    chain = ["doc_id", "_is_root", "_above"]
    above = F.col("_above")
    probes = rows.filter(above.isNotNull()).select(*chain).distinct().select(
        *chain,
        F.posexplode(F.transform(F.sequence(F.lit(1), F.size(above)), lambda k: F.slice(above, 1, k))).alias("_k0", "_prefix"),
    )
    joined = probes.join(nodes, ["doc_id", "_prefix"], "inner").withColumn("_k", F.col("_k0") + 1)
    proper = ~F.col("_is_root")
    aggs = [
        F.max(F.when(proper & F.col("_has_task"), F.col("_k"))).alias("_parent_k"),
        F.max(F.when(F.col("_k") == 1, F.col("_node.title"))).alias("group_title_raw"),
        F.count_if(proper).alias("_n_anc"),
    ]
    for f in inherited:
        v = F.col("_node." + f)
        aggs.append(F.max_by(v, F.when(proper & non_empty(v), F.col("_k"))).alias("_near__" + f))
        aggs.append(F.min_by(v, F.when(proper, F.col("_k"))).alias("_far__" + f))
    # The path moves as its two parts, one of which is a key of the join anyway.
    out = rows.drop("path").join(joined.groupBy(*chain).agg(*aggs), chain, "left")
    path = F.when(F.col("_last").isNull(), F.col("_above")).otherwise(F.concat("_above", F.array("_last")))
    out = out.withColumn("path", path).drop("_is_root", "_above", "_last")
    out = out.withColumns({"raw_" + f: F.col(f) for f in (*inherited, "title")})
    has_anc = F.coalesce(F.col("_n_anc"), F.lit(0)) > 0
    for f in inherited:
        out = out.withColumn(
            f,
            F.when(non_empty(f) | ~has_anc, F.col(f)).otherwise(
                F.when(F.col("_near__" + f).isNotNull(), F.col("_near__" + f)).otherwise(F.col("_far__" + f))
            ),
        )
    out = out.withColumn(
        "parent_code",
        F.when(F.col("_parent_k").isNotNull(), join_path(F.slice(F.col("path"), 1, F.col("_parent_k")), F.col("joiner"))),
    )
    drop = ["_parent_k", "_n_anc"] + [f"_near__{f}" for f in inherited] + [f"_far__{f}" for f in inherited]
    return out.drop(*drop)


def find_missing_parents(rows: DataFrame) -> DataFrame:
    """Distinct paths of two or more segments whose immediate parent path has no row."""
    held = rows.filter(F.col("path").isNotNull()).select("doc_id", F.col("path").alias("_parent")).distinct()
    cand = (
        rows.filter(F.size("path") >= 2)
        .select("doc_id", "path", "joiner", parent_path("path").alias("_parent"))
        .dropDuplicates(["doc_id", "path"])
    )
    missing = cand.join(held, ["doc_id", "_parent"], "left_anti")
    return missing.select(
        "doc_id",
        join_path("path", F.col("joiner")).alias("code"),
        join_path("_parent", F.col("joiner")).alias("missing"),
        "path",
    )


def project_task_codes(rows: DataFrame) -> DataFrame:
    """Add task_code, group_code and depth from the path (nulls without a path)."""
    return (
        rows.withColumn("task_code", join_path("path", F.col("joiner")))
        .withColumn("group_code", F.get(F.col("path"), 0))
        .withColumn("depth", F.size("path").cast("int"))
        .withColumn("depth", F.when(F.col("path").isNotNull(), F.col("depth")))
    )
