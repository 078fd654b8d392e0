"""Distributed writers for the layers. Each writes many part files; nothing passes one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskgrid.config import BRONZE_COLUMNS, FIELDS, PUBLISHED_NAMES, SILVER_COLUMNS
from taskgrid.storage import materialize

BOM = "\ufeff"

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("row_ord", T.LongType()),
        T.StructField("present_fields", T.ArrayType(T.StringType())),
        *[T.StructField(f, T.StringType()) for f in FIELDS],
    ]
)
SILVER_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c == "row_ord" else T.IntegerType() if c == "depth"
                      else T.BooleanType() if c == "has_children" else T.StringType())
        for c in SILVER_COLUMNS
    ]
)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_bronze(bronze: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Bronze rows as Parquet: present_fields keeps its order, null and "" stay distinct."""
    bronze.select(*BRONZE_COLUMNS).write.mode(mode).parquet(path)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)


def write_silver_csv(silver: DataFrame, path: str) -> None:
    """Flat CSV with a header line starting with a byte order mark, quotes doubled, no trimming."""
    cols = list(silver.columns)
    out = silver.select(*[F.col(c).cast("string").alias(BOM + c if i == 0 else c) for i, c in enumerate(cols)])
    out.write.options(**CSV_OPTIONS).csv(path)


def read_silver_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read written CSV back as strings, one row per task."""
    df = spark.read.options(**CSV_OPTIONS, multiLine="true").csv(path)
    first = df.columns[0]
    return df.withColumnRenamed(first, first.lstrip(BOM))


def write_silver_json(silver: DataFrame, path: str) -> None:
    """JSON Lines with every field present (nulls written) and non-ASCII text unescaped."""
    silver.write.option("ignoreNullFields", "false").json(path)


def read_silver_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).json(path)


def _published(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(PUBLISHED_NAMES.get(f.name, f.name), f.dataType) for f in schema])


def publish_tasks(silver: DataFrame, gold: DataFrame, path: str) -> DataFrame:
    """Write tasks as JSON and CSV, and gold as JSON, under the stored names; return the JSON's rows."""
    tasks = silver.toDF(*_published(silver.schema).names)
    write_silver_json(tasks, f"{path}/tasks_json")
    write_silver_csv(tasks, f"{path}/tasks_csv")
    nested = T.ArrayType(_published(gold.schema["data"].dataType.elementType))
    renamed = gold.withColumn("data", F.col("data").cast(nested))
    write_json(renamed.toDF(*_published(renamed.schema).names), f"{path}/groups_json")
    return silver.sparkSession.read.schema(tasks.schema).json(f"{path}/tasks_json")


def write_json(df: DataFrame, path: str) -> None:
    df.write.option("ignoreNullFields", "false").json(path)


def in_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows spread and sorted so that files written from them, read in name order, are in order of ``keys``."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def read_in_order(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Written JSON with ``pos``: each row's position, from 1, when all files are read in name order."""
    part = [F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_start")]
    # Ids grow within a task, which reads every block of a file from start to end.
    rows = spark.read.schema(schema).json(path).select("*", *part).withColumn("_id", F.monotonically_increasing_id())
    rows = materialize(rows, "rows_in_order")
    blocks = rows.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_file", "_start", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"))
    return rows.join(offsets, ["_file", "_start"]).select(*schema.names, (F.col("_id") + F.col("_offset") + 1).alias("pos"))
