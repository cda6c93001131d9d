"""Offline metrics, backtests, live monitoring and business impact."""
