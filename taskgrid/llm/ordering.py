"""Places of rows in one order over the whole cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskgrid.storage import materialize

#: Most rows that are sent whole to every executor.
SMALL_ROWS = 10_000


def broadcast_if_small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """Let a join send ``df`` to all executors if it has at most so many rows, else leave it to Spark."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def number_rows(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the place of each row, from 0 without gaps, in ascending order (nulls first).

    Rows are sorted in ranges, so equal values of the first columns don't meet in one task. Rows that
    are equal in ``order`` are numbered in any order, but only once: the result is stored.
    """
    in_ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = materialize(in_ranges.withColumn(name, F.monotonically_increasing_id()), "numbered")
    # The upper bits of the id hold the partition, the lower ones count its rows.
    part, place = F.shiftright(name, 33), F.col(name).bitwiseAND((1 << 33) - 1)
    sizes = stored.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    # One row per partition.
    numbered = stored.join(F.broadcast(starts), part == F.col("_part"))
    return numbered.withColumn(name, place + F.col("_start")).select(stored.columns)
