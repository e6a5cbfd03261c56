"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents.  Nothing outside this
subpackage imports it.
"""
