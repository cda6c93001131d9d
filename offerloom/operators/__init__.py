"""Reusable DataFrame transformations: data preparation, audits, statistics and safe joins."""
