"""Reading raw extracts and writing result tables."""

from ledgerspark.sources.raw import RAW_SCHEMAS, RAW_TABLES, SEED_SCHEMA, load_seed, read_source, read_sources
from ledgerspark.sources.sinks import export_report, publish_view, write_by_month, write_table

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "SEED_SCHEMA",
    "load_seed",
    "read_source",
    "read_sources",
    "export_report",
    "publish_view",
    "write_by_month",
    "write_table",
]
