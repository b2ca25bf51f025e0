"""Writers for the jobs' outputs: text lines, keyed tables, quarantine tables."""

from keyline.sinks.files import write_keyed_table, write_table, write_text_lines

__all__ = ["write_keyed_table", "write_table", "write_text_lines"]
