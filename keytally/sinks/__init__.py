"""Outputs: sorted key TAB value text folders and typed tables."""

from keytally.sinks.kv_text import kv_lines, read_kv_text, write_kv_text

__all__ = ["kv_lines", "read_kv_text", "write_kv_text"]
