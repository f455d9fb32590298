"""Operators for preparing text as training data for language models."""
