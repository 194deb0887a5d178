"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or vectors) and the
jobs that apply it to a folder of tables. Nothing outside this package depends
on it.
"""
