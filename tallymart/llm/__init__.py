"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, they take DataFrames with ``doc_id`` and ``text`` columns. Texts are
processed in full, without truncation. Nothing else in the library depends on this package.
"""
