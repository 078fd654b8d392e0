"""Header recognition: the standard field of each column, and whether a table is a task table.

The header cells of a table are an array within its row, so recognising them needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskgrid.config import EXACT_MATCH_MAX_LEN, FIELDS, REQUIRED_FIELDS, SYNONYMS
from taskgrid.functions.text import normalize_header


@dataclass(frozen=True)
class HeaderRules:
    """The header texts of each field, and the fields that a task table must have."""

    synonyms: Mapping[str, Sequence[str]] = field(default_factory=lambda: SYNONYMS)
    required: Sequence[str] = REQUIRED_FIELDS


DEFAULT_RULES = HeaderRules()


def grid_cells(rows: Column) -> Column:
    """Rows of texts as one array of cells: row_idx, col_idx and text."""
    none = F.array().cast("array<string>")
    return F.flatten(
        F.transform(
            rows,
            lambda row, r: F.transform(
                F.coalesce(row, none),
                lambda text, c: F.struct(r.alias("row_idx"), c.alias("col_idx"), text.alias("text")),
            ),
        )
    )


def _field_of(text: Column, rules: HeaderRules) -> Column:
    """The first field in rank order with a synonym that fits ``text``, and whether it equals one.

    Short synonyms must be the whole text; longer ones may stand within it.
    """
    found = F.lit(None).cast("struct<field:string,is_exact:boolean>")
    for name in reversed(FIELDS):
        synonyms = [s.lower() for s in rules.synonyms.get(name, ())]
        if synonyms:
            exact = fits = text.isin(synonyms)
            for synonym in synonyms:
                if len(synonym) > EXACT_MATCH_MAX_LEN:
                    fits |= text.contains(synonym)
            found = F.when(fits, F.struct(F.lit(name).alias("field"), exact.alias("is_exact"))).otherwise(found)
    return found


def read_headers(df: DataFrame, cells: Column, rules: HeaderRules = DEFAULT_RULES) -> DataFrame:
    """Add what the header ``cells`` of each row (an array of row_idx, col_idx, text) say.

    * ``matches``: the field of each column, from its first row that matches any: col_idx, field,
      is_exact and match_row;
    * ``mapping``: column -> field with one column for each field. An exact match beats a partial one,
      then the one found first wins, by row, then column;
    * ``fields``: the mapped fields in rank order;
    * ``is_header``: whether all required fields are mapped;
    * ``header_rows``: the number of rows down to the last one in which any cell matches.
    """
    normal = F.transform(
        cells,
        lambda c: F.struct(
            c["col_idx"].alias("col_idx"), c["row_idx"].alias("match_row"), normalize_header(c["text"]).alias("text")
        ),
    )
    found = F.transform(
        normal,
        lambda c: F.struct(
            c["col_idx"].alias("col_idx"), c["match_row"].alias("match_row"), _field_of(c["text"], rules).alias("found")
        ),
    )
    df = df.withColumn("_hits", F.filter(found, lambda h: h["found"].isNotNull()))
    first = F.filter(
        "_hits",
        lambda h: ~F.exists(
            "_hits", lambda o: (o["col_idx"] == h["col_idx"]) & (o["match_row"] < h["match_row"])
        ),
    )
    df = df.withColumn(
        "matches",
        F.transform(
            first,
            lambda h: F.struct(
                h["col_idx"].alias("col_idx"),
                h["found"]["field"].alias("field"),
                h["found"]["is_exact"].alias("is_exact"),
                h["match_row"].alias("match_row"),
            ),
        ),
    )

    def order(m: Column) -> Column:
        return F.struct((~m["is_exact"]).alias("a"), m["match_row"].alias("b"), m["col_idx"].alias("c"))

    kept = F.filter(
        "matches",
        lambda m: ~F.exists("matches", lambda o: (o["field"] == m["field"]) & (order(o) < order(m))),
    )
    df = df.withColumn(
        "mapping",
        F.map_from_entries(F.transform(kept, lambda m: F.struct(m["col_idx"].cast("int"), m["field"]))),
    )
    df = df.withColumn("fields", rank_ordered_fields(F.map_values("mapping")))
    complete = F.lit(True)
    for name in rules.required:
        complete &= F.array_contains("fields", name)
    last = F.array_max(F.transform("_hits", lambda h: h["match_row"]))
    return df.withColumns(
        {"is_header": complete, "header_rows": F.coalesce(last + 1, F.lit(0)).cast("int")}
    ).drop("_hits")


def rank_ordered_fields(names: Column) -> Column:
    """Sort an array of field names by field rank."""
    return F.filter(F.array(*map(F.lit, FIELDS)), lambda f: F.array_contains(names, f))
