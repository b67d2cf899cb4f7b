"""Text corpus preparation for language-model training: filter, deduplicate, redact, mix, encode.

The operators take documents with ``doc_id`` and ``text`` columns and share these conventions: null
text is treated as empty, text is never truncated, and an output column overwrites an input column
of the same name. Nothing else in the library depends on this package.
"""
