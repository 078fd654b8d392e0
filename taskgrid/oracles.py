"""DuckDB SQL that states what some jobs return, over the input tables registered as views.

Used by the test suite to cross-check the Spark jobs on small tables.
"""

from taskgrid.operators.layout import FILTER_TABLE_SHAPE_SQL
from taskgrid.sources.listing import LATEST_FILE_VERSIONS_SQL, SCAN_CORPUS_SQL

ORACLE_SQL: dict[str, str] = {
    "scan_corpus": SCAN_CORPUS_SQL,
    "latest_file_versions": LATEST_FILE_VERSIONS_SQL,
    "filter_table_shape": FILTER_TABLE_SHAPE_SQL,
}
