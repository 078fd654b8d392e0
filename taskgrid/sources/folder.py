"""Plain folders of files: listed and read on the executors, whatever the files' names.

Spark's own file sources skip names that begin with ``_`` or ``.``; this one reads them like others. A
folder can be in any storage that Arrow's file systems know.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.storage import materialize

# Functions of this module run in Python workers; ship them by value so the workers do not need
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Most bytes that fit in one value.
MAX_BYTES = 2**31 - 1024
_ENTRY = "path string, is_folder boolean, modified_at timestamp, size_bytes bigint"


def _list_one_level(root: str):
    """A function for mapInArrow that lists what lies directly in each folder."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                found = files.get_file_info(fs.FileSelector(base + folder))
                rows = [
                    (f"{folder}/{f.base_name}", f.type == fs.FileType.Directory, f.mtime or datetime.fromtimestamp(0, timezone.utc), f.size)
                    for f in found
                ]
                if rows:
                    types = [pa.string(), pa.bool_(), pa.timestamp("us", "UTC"), pa.int64()]
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=["path", "is_folder", "modified_at", "size_bytes"])

    return list_folders


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """All files below ``root``: upload_id, path, modified_at, size_bytes and ``folder``, the root itself.

    ``path`` begins with a slash and goes on from there. ``upload_id`` names a version of a file: it
    is the same in every listing until the file changes. Each level of folders is listed in parallel.
    """
    root = root.rstrip("/")
    levels = [spark.createDataFrame([("",)], "path string")]
    while not levels[-1].isEmpty():
        below = levels[-1].select("path").repartition("path").mapInArrow(_list_one_level(root), _ENTRY)
        found = materialize(below, "folder_level")
        levels[-1] = found.filter("not is_folder")
        levels.append(found.filter("is_folder"))
    files = reduce(DataFrame.unionByName, levels[:-1])
    version = F.xxhash64("path", "modified_at", "size_bytes")
    return files.select(version.alias("upload_id"), "path", "modified_at", "size_bytes", F.lit(root).alias("folder"))


def _read_file(folder: str, path: str) -> bytes | None:
    files, base = fs.FileSystem.from_uri(folder)
    try:
        with files.open_input_stream(base + path) as stream:
            content = stream.read()
    except OSError:
        return None
    return content if len(content) <= MAX_BYTES else None


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            content = _read_file(batch["folder"][i].as_py(), batch["path"][i].as_py())
            yield batch.slice(i, 1).append_column("content", pa.array([content], pa.binary()))


def add_contents(files: DataFrame) -> DataFrame:
    """Add ``content`` to files of ``list_folder``, one at a time; null if a file is gone or too large."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema)
    return files.mapInArrow(_read_batches, f"{schema}, content binary")
