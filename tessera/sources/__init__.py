"""Readers and writers: text lines, delimited text, JSON Lines and Parquet tables."""
from tessera.sources.json import read_json, write_json
from tessera.sources.tables import read_table, rejection_reason, split_valid, write_table
from tessera.sources.text import read_lines, write_lines

__all__ = [
    "read_json",
    "read_lines",
    "read_table",
    "rejection_reason",
    "split_valid",
    "write_json",
    "write_lines",
    "write_table",
]
