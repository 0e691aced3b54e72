"""Reading the raw feeds and writing staged tables."""

from plateflow.sources.tables import SCHEMAS, Feeds, read_table
from plateflow.sources.staging import append_table, is_staged, read_staged, stage_table, staging_path, table_of

__all__ = ["SCHEMAS", "Feeds", "read_table", "append_table", "is_staged", "read_staged", "stage_table",
           "staging_path", "table_of"]
