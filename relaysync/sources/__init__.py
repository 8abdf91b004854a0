"""Reading replicated tables with fixed schemas, manifest extracts, staged loads, sinks."""

from relaysync.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
