"""Distributed nearest-neighbour search over ratings and over profiles."""
