"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns.
Other columns are ignored or passed through. Output columns overwrite existing columns of the same name.
"""
