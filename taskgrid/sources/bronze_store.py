"""Stored bronze: JSON arrays of row objects, one body per document file, parsed JVM-side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskgrid.config import FIELDS, STORED_NAMES

STORED_KEYS = [STORED_NAMES[f] for f in FIELDS]


def latest_bodies(store: DataFrame) -> DataFrame:
    """Per file_path the body with the greatest written_at (exact repeats count once)."""
    return store.groupBy("file_path").agg(F.max(F.struct("written_at", "body")).alias("_b")).select("file_path", F.col("_b.written_at").alias("written_at"), F.col("_b.body").alias("body"))


#: What counts as JSON in a body: nothing beyond the standard.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_array(body: str = "body") -> Column:
    """Whether a body is valid JSON that is exactly one array."""
    # Text after the array makes the whole invalid, ends it early or adds elements.
    whole = F.expr(f"json_array_length(concat('[', {body}, ',0]')) = 2")
    return F.coalesce(whole & F.expr(f"json_array_length({body})").isNotNull(), F.lit(False))


def read_objects(bodies: DataFrame, body: Column, value: str, name: str) -> DataFrame:
    """Add ``name``: the objects of each body as maps to ``value``; null unless it is one array of objects.

    Elements are read one by one, so only a single value is bound by a size limit, not the body.
    """
    # Inside an exploded array the text is parsed once, however often the result is used.
    parsed = F.from_json(F.when(is_one_array(), body), f"array<map<string,{value}>>", STRICT)
    read = bodies.select("*", F.explode(F.array(parsed)).alias(name))
    return read.withColumn(name, F.when(~F.exists(name, lambda row: row.isNull()), F.col(name)))


def quote_numbers(body: str = "body") -> Column:
    """The body with every number outside strings put in quotes, so that its text stays as it is."""
    parts = F.regexp_extract_all(body, F.lit(r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"]++'), F.lit(0))
    number = r"-?[0-9][0-9.eE+-]*+"
    return F.array_join(
        F.transform(parts, lambda p: F.when(p.startswith('"'), p).otherwise(F.regexp_replace(p, number, '"$0"'))), ""
    )


def parse_bodies(bodies: DataFrame, doc_col: str = "file_path") -> DataFrame:
    """JSON array bodies -> bronze rows (doc_id, row_ord, present_fields, fields).

    A body that is not exactly one JSON array of objects gives no rows. A key holding JSON null is
    present; a number keeps its JSON text; keys outside the stored vocabulary are ignored.
    """
    has_numbers = F.col("body").rlike(r'"\s*+:\s*+[-0-9\[{]')
    text = F.when(has_numbers, quote_numbers()).otherwise(F.col("body"))
    parsed = read_objects(bodies, text, "string", "_rows").select(F.col(doc_col).alias("doc_id"), "_rows")
    parsed = parsed.filter(F.size("_rows") > 0)
    keys = F.array_distinct(F.flatten(F.transform("_rows", lambda m: F.map_keys(m))))
    # In the order of the stored vocabulary; the keys of all rows are gathered once, not for each name.
    present = F.array_intersect(F.array(*[F.lit(k) for k in STORED_KEYS]), keys)
    stored_to_field = F.create_map(*[x for f in FIELDS for x in (F.lit(STORED_NAMES[f]), F.lit(f))])
    parsed = parsed.withColumn("present_fields", F.transform(present, lambda k: stored_to_field[k]))
    rows = parsed.select("doc_id", "present_fields", F.posexplode("_rows").alias("_pos", "_m"))
    return rows.select(
        "doc_id",
        (F.col("_pos") + 1).cast("bigint").alias("row_ord"),
        "present_fields",
        *[F.try_element_at(F.col("_m"), F.lit(STORED_NAMES[f])).alias(f) for f in FIELDS],
    )


def replay_bronze(store: DataFrame) -> DataFrame:
    """Stored bronze -> bronze rows, the newest body per file; doc_id is the file path."""
    return parse_bodies(latest_bodies(store))


#: Problems of stored bodies, in the order in which they are looked for.
KINDS = ("invalid_json", "not_array", "non_string_value", "unknown_key")


def validate_bronze_store(store: DataFrame) -> DataFrame:
    """One row per stored body (per file_path and written_at) that cannot be replayed faithfully.

    kind, first that applies: invalid_json, not_array (not an array of objects), non_string_value,
    unknown_key. n_rows is the element count when the body is an array. Of different bodies with the
    same file_path and written_at, the one with the first kind is reported.
    """
    bodies = read_objects(store, F.col("body"), "variant", "rows").withColumn("alone", F.expr("json_array_length(concat('[', body, ',0]')) = 2"))
    rows = F.col("rows")
    non_string = F.exists(
        rows, lambda m: F.exists(F.map_values(m), lambda x: ~F.schema_of_variant(x).isin("STRING", "VOID"))
    )
    known = F.array(*[F.lit(k) for k in STORED_KEYS])
    unknown = F.exists(rows, lambda m: F.exists(F.map_keys(m), lambda k: ~F.array_contains(known, k)))
    rank = (
        F.when(~F.coalesce("alone", F.lit(False)), 0)
        .when(rows.isNull(), 1)
        .when(non_string, 2)
        .when(unknown, 3)
    )
    n_rows = F.when(F.col("alone"), F.expr("json_array_length(body)").cast("bigint"))
    found = bodies.select("file_path", "written_at", rank.alias("rank"), n_rows.alias("n_rows")).filter("rank is not null")
    return (
        found.groupBy("file_path", "written_at")
        .agg(F.min(F.struct("rank", "n_rows")).alias("first"))
        .select("file_path", "written_at", F.get(F.array(*map(F.lit, KINDS)), "first.rank").alias("kind"), "first.n_rows")
    )


def quarantine_bodies(store: DataFrame, path: str) -> None:
    """Write the stored bodies that cannot be replayed, with their problem, to a new folder."""
    bad = validate_bronze_store(store).filter(F.col("kind").isin("invalid_json", "not_array"))
    store.distinct().join(bad.select("file_path", "written_at", "kind"), ["file_path", "written_at"]).write.parquet(path)
