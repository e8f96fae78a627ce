"""Operators that turn crawled pages and raw documents into a training corpus.

Nothing else in the library depends on this package. ``jobs`` provides a built-in job for most
operators; the other modules take and return DataFrames or columns.
"""
