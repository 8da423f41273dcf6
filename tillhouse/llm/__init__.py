"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization and sharding.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Null text is treated as empty.
Other columns are ignored or passed through; an input column with the same name as an output column is overwritten.
Nothing else in the library depends on this package.
"""
