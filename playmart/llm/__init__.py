"""Operators that turn a raw text corpus into training data for a language model.

Documents are rows with ``doc_id`` and ``text`` columns. An operator that adds columns overwrites input columns
of the same name and passes through all others, regardless of name.
"""
