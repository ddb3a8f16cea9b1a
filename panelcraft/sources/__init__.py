"""Reading tables and landed files, and writing them back safely."""

from panelcraft.sources.tables import read_location, read_table, table_path, work_location
from panelcraft.sources.sinks import (
    append_new_keys,
    append_newer,
    latest_value,
    merge_by_key,
    newer_than,
    replace_table,
)

__all__ = [
    "append_new_keys",
    "append_newer",
    "latest_value",
    "merge_by_key",
    "newer_than",
    "read_location",
    "read_table",
    "replace_table",
    "table_path",
    "work_location",
]
