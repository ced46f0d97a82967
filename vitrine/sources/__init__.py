"""Reading operational extracts and writing warehouse tables."""

from vitrine.sources.raw import SOURCE_TABLES, SourceTables, read_jdbc, read_source
from vitrine.sources.sinks import (append_table, insert_missing, publish_tables,
                                   read_published, read_query, replace_table, write_by_month)

__all__ = [
    "SOURCE_TABLES", "SourceTables", "read_jdbc", "read_query", "read_source",
    "append_table", "insert_missing", "publish_tables", "read_published",
    "replace_table", "write_by_month",
]
