"""Operators that turn a raw corpus into training data for language models.

Document tables have the columns `doc_id` and `text`. Nothing else in the library depends on this package.
"""
