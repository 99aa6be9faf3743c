"""Operators that turn a raw corpus into training data for language models.

Most take a documents DataFrame with an integer `doc_id`, a `text` column and any other columns.
Nothing else in the library depends on this package.
"""
