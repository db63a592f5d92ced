"""Inputs: text folders, earlier result folders, and tables rendered as lines."""
from keytally.sources.tables import lineitem_fields, render_lines
from keytally.sources.text import (
    list_files,
    read_lines,
    read_numbered_lines,
    relative_path,
    uri_prefixes,
)

__all__ = [
    "lineitem_fields",
    "list_files",
    "read_lines",
    "read_numbered_lines",
    "relative_path",
    "render_lines",
    "uri_prefixes",
]
