"""Preparation of text corpora for training language models.

Each operator takes a documents table (``doc_id``, ``text`` and, where it says
so, further columns) and returns a DataFrame. Nothing outside this package
imports it.
"""
