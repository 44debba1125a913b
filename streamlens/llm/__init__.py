"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of texts; ``jobs`` applies them to the
``documents`` table. Nothing else in the package imports this one.
"""
