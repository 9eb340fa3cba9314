"""Operators that turn a text corpus into training data for language models.

Each module implements and documents one operator. Operators take a table with ``doc_id`` and
``text`` columns and ignore all other columns, regardless of name. ``queries`` applies them to a
directory of tables. Nothing outside this package depends on it.
"""
