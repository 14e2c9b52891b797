"""Operators that turn a raw text corpus into training data for language models.

Inputs are DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise, null text is
treated as empty, text is never truncated, every input row produces a result even if it is a duplicate
or has a null id, empty input produces empty output, and other columns are never read.
"""
