"""Operators for preparing text and vector corpora as training data."""
