"""Table schemas, readers and idempotent writers."""

from noteledger.sources.tables import SCHEMAS, Tables, read_table
from noteledger.sources.sinks import (
    overwrite_day,
    overwrite_partitions,
    workspace_dir,
)

__all__ = [
    "SCHEMAS",
    "Tables",
    "read_table",
    "overwrite_day",
    "overwrite_partitions",
    "workspace_dir",
]
