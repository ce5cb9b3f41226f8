"""Operators that prepare text, page and vector tables for language-model training."""
