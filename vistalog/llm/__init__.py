"""Operators for preparing text collections as language-model training data."""
