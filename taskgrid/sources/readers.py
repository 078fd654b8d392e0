"""Readers that turn the bytes of one file into sheet records, chosen by file extension.

A reader is a function of a file's bytes. It yields one dict for each record, with these values of
``rec`` and their other keys; keys left out are null:

* ``cell``: sheet_index, sheet_name, row_idx, col_idx, kind (string, number, date or boolean), and text,
  number or time
* ``merge``: sheet_index, row_idx, col_idx, max_row, max_col of a merged range, all inclusive
* ``sheet``: sheet_index, sheet_name, max_row, max_col; once for each sheet, also an empty one
* ``error``: detail, and sheet_index and sheet_name if only that sheet can't be read

Indexes start at 0. To read a further format, add its reader to a copy of DEFAULT_READERS and pass that
to the run. An exception makes the file unreadable and never stops the run.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Callable, Iterator, Mapping

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskgrid.sources import workbook
from taskgrid.storage import materialize

# Functions of this module run in Python workers; ship them by value so the workers do not need
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Reader = Callable[[bytes], Iterator[dict]]
#: Readers by lower-cased extension. PDFs come as decoded tables and have none.
DEFAULT_READERS: Mapping[str, Reader] = {"xlsx": workbook.read_workbook, "xlsm": workbook.read_workbook}
#: Records that are handed to Spark at once.
BATCH_RECORDS = 8192


def read_csv(content: bytes) -> Iterator[dict]:
    """Reader for UTF-8 CSV files: one sheet without a name, empty fields are null."""
    csv.field_size_limit(2**31 - 1)
    last_row = last_col = -1
    for row, values in enumerate(csv.reader(io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline=""))):
        for col, text in enumerate(values):
            if text:
                last_row, last_col = row, max(last_col, col)
                yield dict(rec="cell", sheet_index=0, row_idx=row, col_idx=col, kind="string", text=text)
    yield dict(rec="sheet", sheet_index=0, max_row=last_row, max_col=last_col)


def _decoder(readers: Mapping[str, Reader]):
    """A function for mapInArrow from files (upload_id, format, content) to their records."""

    def decode(batches):
        import pyarrow as pa

        schema = pa.schema(workbook.RECORD_FIELDS)

        def records(upload_id, reader, content):
            try:
                for record in reader(content):
                    yield {**record, "upload_id": upload_id}
            except Exception as exc:  # one unreadable file must not stop the run
                yield dict(upload_id=upload_id, rec="error", detail=f"{type(exc).__name__}: {exc}")

        for batch in batches:
            out = []
            for upload_id, name, content in zip(*(batch[c] for c in ("upload_id", "format", "content"))):
                for record in records(upload_id.as_py(), readers[name.as_py()], content.as_py() or b""):
                    out.append(record)
                    if len(out) >= BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(out, schema=schema)
                        out = []
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    return decode


def decode_files(files: DataFrame, readers: Mapping[str, Reader] = DEFAULT_READERS) -> DataFrame:
    """The records of all ``files`` (upload_id, format, content), stored once.

    Records come while a file is still being read. If a sheet or file breaks off midway, what was read of
    it is left out, and only its error stays.
    """
    decoded = files.select("upload_id", "format", "content").mapInArrow(_decoder(readers), workbook.DECODED_SCHEMA)
    stored = materialize(decoded, "sheet_records")
    broken = workbook.errors_of(stored).select("upload_id", F.col("sheet_index").alias("broken_sheet")).distinct()
    if broken.isEmpty():
        return stored
    same = (stored["upload_id"] == broken["upload_id"]) & (
        F.col("broken_sheet").isNull() | (F.col("broken_sheet") == F.col("sheet_index"))
    )
    intact = stored.filter("rec <> 'error'").join(broken, same, "left_anti")
    return intact.unionByName(stored.filter("rec = 'error'"))
