"""Readers for the five raw inputs and writers for the published layers."""

from spendlens.sources.raw import RAW_SCHEMAS, RAW_TABLES, read_raw_table, read_raw_tables
from spendlens.sources.tables import (
    LAYERS,
    publish_table,
    publish_view,
    storage_root,
    table_path,
    warehouse_root,
)

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "read_raw_table",
    "read_raw_tables",
    "LAYERS",
    "publish_table",
    "publish_view",
    "storage_root",
    "table_path",
    "warehouse_root",
]
