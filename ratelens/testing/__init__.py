"""Helpers for checking job results: a local session and result comparison."""
