"""Operators that prepare text, web pages and vectors for model training."""
