"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator takes documents with an
integer `doc_id` and a `text` column, treats null text as an empty string, and returns an empty result for empty input.
"""
