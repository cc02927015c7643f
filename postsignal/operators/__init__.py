"""Reusable DataFrame transformations: features, splits, metrics and diagnostics."""
