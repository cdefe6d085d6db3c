"""Corpus preprocessing for LLM training: filtering, deduplication, redaction and packing.

The operators take DataFrames with ``doc_id`` and ``text`` columns and return DataFrames. Nothing
else in the library depends on this package. See this package's ``README.md`` for each operator.
"""
