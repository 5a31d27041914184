"""Domain-agnostic DataFrame-in, DataFrame-out operators, parameterized by column names.

An operator that learns from data is a small dataclass with ``fit`` and ``transform``, plus a
convenience function that runs both. State that grows with the data, such as per-key statistics,
is kept in a DataFrame.
"""
