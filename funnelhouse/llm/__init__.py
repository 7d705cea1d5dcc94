"""Operators that turn documents, conversations and embeddings into data for language models.

Nothing else in the library depends on this package.
"""
