"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- A *word* is a run of characters other than ASCII whitespace, and null text is treated as empty.
- An operator that adds columns overwrites input columns of the same names and keeps all others.
- Results do not depend on row order or partitioning, so task retries are deterministic.
"""
