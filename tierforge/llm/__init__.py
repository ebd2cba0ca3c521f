"""Operators that prepare text corpora, vectors and web pages for model training.

Each module holds one operator over plain DataFrames; ``jobs`` applies the
operators to a folder of tables.  Nothing else in the library imports this
subpackage.
"""
