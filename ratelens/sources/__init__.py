"""Readers and parsers: raw lines in, typed DataFrames out."""
