"""Reusable DataFrame steps: ranking, keyed replacement, quality checks, sketches."""
