"""Ordered scans (running counts) that stay distributed when one document is very large.

A running count over a whole document would put that document in one window partition. Instead
the rows are cut into blocks that are contiguous in the scan order: each block computes its own
running count, block totals are prefix-summed over the (few) blocks of the group, and the offset
is joined back. No window partition ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 262_144


def block_rows(spark=None) -> int:
    """Rows per scan block; override with the ``taskgrid.scan.blockRows`` session setting."""
    if spark is not None:
        v = spark.conf.get("taskgrid.scan.blockRows", None)
        if v:
            return int(v)
    return DEFAULT_BLOCK_ROWS


def running_count(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    flag: Column,
    out_col: str,
    block_cols: Sequence[Column] | None = None,
    position_col: str | None = None,
    rows_per_block: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = number of rows with ``flag`` true up to and including this row.

    Rows are ordered by ``order_cols`` within ``partition_cols``. Blocks are either given as
    ``block_cols`` (expressions that are non-decreasing in the scan order, e.g. page and table of a
    PDF piece) or cut from an integer ``position_col`` every ``rows_per_block`` positions.
    """
    part = list(partition_cols)
    if block_cols is None:
        if position_col is None:
            raise ValueError("running_count needs block_cols or position_col")
        n = rows_per_block or block_rows(df.sparkSession)
        block_cols = [F.floor(F.col(position_col) / F.lit(n)).alias("_blk0")]
    blk_names = []
    cols = []
    for i, b in enumerate(block_cols):
        name = f"_blk{i}"
        blk_names.append(name)
        cols.append(b.alias(name))
    df = df.select("*", F.coalesce(flag.cast("long"), F.lit(0)).alias("_flag"), *cols)
    # Rows may already be spread by the group alone, which would leave all its blocks in one task.
    df = df.repartition(*part, *blk_names)
    local = Window.partitionBy(*part, *blk_names).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = df.withColumn("_local", F.sum("_flag").over(local))
    totals = df.groupBy(*part, *blk_names).agg(F.sum("_flag").alias("_tot"))
    prior = Window.partitionBy(*part).orderBy(*blk_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, *blk_names, F.coalesce(F.sum("_tot").over(prior), F.lit(0)).alias("_off")
    )
    out = df.join(offsets, [*part, *blk_names], "inner")
    return out.withColumn(out_col, F.col("_local") + F.col("_off")).drop("_flag", "_local", "_off", *blk_names)
