"""Work folder and materialisation of intermediate results.

Intermediate tables are written as Parquet under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and read back, which cuts long lineages and lets a job survive lost
executors without recomputing from the sources.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When the session names none and Spark runs in local mode, a fresh temporary folder is set as
    the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        d = tempfile.mkdtemp(prefix="taskgrid-ckpt-")
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for this run's output ``name``."""
    return f"{checkpoint_dir(spark)}/taskgrid/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder under the checkpoint folder and read it back.

    Readers that filter by a column of ``partition_by`` read only that part."""
    path = work_path(df.sparkSession, name)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    for made in _open_scopes.get():
        made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if partition_by else df.sparkSession.read.parquet(path)


# The blocks that are open in the running thread, so that jobs side by side keep each other's tables.
_open_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("open_scopes", default=())


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what ``materialize`` writes inside the block when the block ends, also on an error.

    DataFrames built inside can't be read afterwards, so write results before the block ends.
    """
    made: list[str] = []
    before = _open_scopes.set((*_open_scopes.get(), made))
    try:
        yield
    finally:
        _open_scopes.reset(before)
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
