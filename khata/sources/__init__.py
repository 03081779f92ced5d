"""Sources: landed Parquet tables, export documents and postal CSV files."""

from khata.sources.tables import LANDED_TABLES, read_table, source_order, table_path

__all__ = ["LANDED_TABLES", "read_table", "source_order", "table_path"]
