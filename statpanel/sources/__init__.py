"""Sources and sinks: table readers, workbook cell readers, file manifests and writers."""

from statpanel.sources.tables import (
    SOURCE_TABLES,
    STATISTICAL_TABLES,
    drop_empty_rows,
    read_table,
    table_path,
    trim_strings,
)

__all__ = ["SOURCE_TABLES", "STATISTICAL_TABLES", "drop_empty_rows", "read_table", "table_path", "trim_strings"]
