"""Readers and repairs for raw inputs: folder listings, delimited text, JSON lines, workbooks."""
