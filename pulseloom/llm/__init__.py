"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Each operator reads only the columns listed in its
docstring and is unaffected by other columns, regardless of their names.
"""
