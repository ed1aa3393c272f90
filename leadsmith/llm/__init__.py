"""Operators that prepare text, pages, vectors and conversations as model training data."""
