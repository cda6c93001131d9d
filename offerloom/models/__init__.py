"""Trained models and the versioned model registry."""
