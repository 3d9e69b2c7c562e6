"""Operators that prepare text, pages and conversations for language-model training."""
