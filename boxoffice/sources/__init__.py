"""Reading and writing the chain's tables."""

from boxoffice.sources.tables import Catalog, load_catalog, read_table, scan_table, stream_table

__all__ = ["Catalog", "load_catalog", "read_table", "scan_table", "stream_table"]
