"""Operators that prepare text, web pages and embeddings for model training.

Nothing else in the library imports this subpackage. Each operator module has a
DataFrame-level interface; ``queries.py`` applies the operators to stored tables."""
