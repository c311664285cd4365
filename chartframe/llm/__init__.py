"""Operators that prepare large text corpora for training language models.

Each module holds one operator with a general interface; :mod:`chartframe.llm.jobs`
binds them to a folder of Parquet tables. All operators read whole texts of all rows.
Words are runs of characters other than the ASCII white space ``\\x20 \\x09-\\x0D``.
"""
