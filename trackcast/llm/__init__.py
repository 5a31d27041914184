"""Operators that turn a large document corpus into training data for language models.

Each module implements one DataFrame operator. ``queries`` applies them to the tables in a data
directory. Nothing else in the library depends on this package.
"""
