"""Reusable DataFrame operators that handle skewed keys."""
