"""Operators that prepare text and web captures as training data for language models."""
