"""Input tables: explicit schemas and readers."""

from kindred.sources.tables import SCHEMAS, observations, read_table, row_matrix, table_path

__all__ = ["SCHEMAS", "observations", "read_table", "row_matrix", "table_path"]
