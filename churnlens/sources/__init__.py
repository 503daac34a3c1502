"""Readers and writers for the subscriber tables."""

from churnlens.sources.tables import (
    read_changes,
    read_reasons,
    read_subscribers,
    read_table,
    table_path,
)
from churnlens.sources.sinks import write_table
