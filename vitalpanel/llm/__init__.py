"""Text corpus preparation for language model training: filtering, deduplication and tokenisation.

Operators take a DataFrame with the columns ``doc_id`` and ``text``. Additional columns may have any
name, but are overwritten if they share a name with an output column. Nothing else in the library
depends on this package.
"""
