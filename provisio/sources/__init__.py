"""Reading inputs by declared schema, and writing tables and views."""
from provisio.sources.store import TableStore
from provisio.sources.tables import (
    MissingColumnError,
    conform,
    read_applications,
    read_feed,
    read_history,
    read_optional_history,
    read_scenarios,
    read_table,
    table_path,
)

__all__ = [
    "MissingColumnError",
    "TableStore",
    "conform",
    "read_applications",
    "read_feed",
    "read_history",
    "read_optional_history",
    "read_scenarios",
    "read_table",
    "table_path",
]
