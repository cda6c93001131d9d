"""Recommenders that score products from ratings and SME profiles."""
