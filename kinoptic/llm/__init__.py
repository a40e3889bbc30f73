"""Operators that turn a raw text corpus into training data for language models.

The operators work on any DataFrame, and :mod:`kinoptic.llm.queries` applies them to the tables
in a data directory. Nothing else in the library depends on this package.
"""
