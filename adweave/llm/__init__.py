"""Operators that turn documents, conversations and embeddings into model training data.

Each operator takes DataFrames and has its own module; ``queries`` applies them to stored tables.
Nothing else in the library depends on this package.
"""
