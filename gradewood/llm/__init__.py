"""Operators that turn a raw text corpus into training data for language models.

A *documents* DataFrame has at least the columns `doc_id` (bigint) and `text`. Every operator reads
whole texts, treats null text as empty, and documents its edge cases in its docstring.
Nothing else in the library depends on this package.
"""
