"""Prepare text corpora for training language models.

Each operator has its own module, and ``jobs`` applies them to a directory of source tables.
Nothing else in the library depends on this package.
"""
