"""Corpus preparation for language-model training: filtering, deduplication and tokenisation.

A documents table has an integer ``doc_id`` column and a ``text`` column. Throughout this package,
null text is treated as empty, and an operator's output columns overwrite input columns of the same
name. Nothing else in the library depends on this package.
"""
