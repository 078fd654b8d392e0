"""The file listing: one row per listed file version (path, modification time, bytes)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskgrid.config import SUPPORTED_FORMATS
from taskgrid.storage import materialize


class UnsupportedFileError(RuntimeError):
    """Strict mode: a listed file cannot be read."""


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def file_format(path: Column, formats: Iterable[str] = SUPPORTED_FORMATS) -> Column:
    """A path's format: the lower-cased text after the last '.' of its file name; null if it isn't supported."""
    name = file_name(path)
    ext = F.lower(F.substring_index(name, ".", -1))
    return F.when(F.contains(name, F.lit(".")) & ext.isin(list(formats)), ext)


def distinct_versions(listing: DataFrame) -> DataFrame:
    """One row per upload_id (listing rows repeated by the feed count once); content is not read."""
    return listing.select("upload_id", "path", "modified_at", "size_bytes").dropDuplicates(["upload_id"])


def scan_corpus(listing: DataFrame, strict: bool = False, formats: Iterable[str] = SUPPORTED_FORMATS) -> DataFrame:
    """Every file version with its reader format, file name and whether it is its path's latest."""
    v = distinct_versions(listing)
    w = Window.partitionBy("path").orderBy(F.col("modified_at").desc(), F.col("upload_id").desc())
    out = v.select(
        "upload_id",
        "path",
        file_name(F.col("path")).alias("source_file"),
        file_format(F.col("path"), formats).alias("format"),
        "size_bytes",
        (F.row_number().over(w) == 1).alias("is_latest"),
        "modified_at",
    )
    if strict:
        bad = materialize(out.filter(F.col("is_latest") & F.col("format").isNull()).select("upload_id", "path"), "unsupported_files")
        if n := bad.count():
            raise UnsupportedFileError(f"{n} unsupported files, listed in {bad.inputFiles()[0].rpartition('/')[0]}")
    return out


def latest_file_versions(listing: DataFrame) -> DataFrame:
    """The current version of each path, with the number of distinct versions listed for it."""
    v = distinct_versions(listing)
    return v.groupBy("path").agg(
        F.max_by(F.struct("upload_id", "modified_at", "size_bytes"), F.struct("modified_at", "upload_id")).alias("_v"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
    ).select("path", "_v.upload_id", "_v.modified_at", "_v.size_bytes", "n_versions")


def latest_supported(listing: DataFrame) -> DataFrame:
    """Latest version of each path whose format is supported: upload_id, path (= doc_id), format."""
    return scan_corpus(listing).filter(F.col("is_latest") & F.col("format").isNotNull()).select(
        "upload_id", "path", "source_file", "format", "size_bytes"
    )


# DuckDB statement of scan_corpus over the source_files view.
SCAN_CORPUS_SQL = """
WITH v AS (SELECT DISTINCT upload_id, path, modified_at, size_bytes FROM source_files),
n AS (SELECT *, regexp_extract(path, '[^/]*$') AS source_file FROM v)
SELECT upload_id, path, source_file,
       CASE WHEN strpos(source_file, '.') > 0
                 AND lower(regexp_extract(source_file, '[^.]*$')) IN ('pdf', 'xlsx', 'xlsm')
            THEN lower(regexp_extract(source_file, '[^.]*$')) END AS format,
       size_bytes,
       row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, upload_id DESC) = 1 AS is_latest
FROM n
"""

# DuckDB statement of latest_file_versions over the source_files view.
LATEST_FILE_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT upload_id, path, modified_at, size_bytes FROM source_files),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, upload_id DESC) AS rk,
             count(*) OVER (PARTITION BY path) AS n_versions FROM v)
SELECT path, upload_id, modified_at, size_bytes, n_versions FROM r WHERE rk = 1
"""
