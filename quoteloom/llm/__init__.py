"""Text corpus preparation for language model training: filtering, deduplication, mixing and token output.

The operators take DataFrames with an integer ``doc_id`` column and a ``text`` column. Nothing else in
the library depends on this package.
"""
