"""taskgrid: Spark jobs that turn task-assignment tables in plan documents into clean task data.

Layers:
  bronze  rows as read from a document (one row per table row, before interpretation)
  silver  one row per real task, with paths, inherited values, parents and groups
  gold    tasks nested by group, in source order

Every operator is a DataFrame -> DataFrame transform keyed by ``doc_id``; row order within a
document lives in a column (``row_ord`` or ``page, tbl, row_idx``), never in partition order.
"""

__all__ = ["config"]
