"""Reusable table operators built from DataFrame calls."""
