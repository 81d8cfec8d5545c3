"""Readers and writers: stored tables, raw uploads, workbooks and reports."""

from wellscope.sources.tables import (
    read_stored_dataset,
    read_table,
    stored_tables,
    well_attributes,
)

__all__ = ["read_table", "stored_tables", "well_attributes"]
