"""Residual disclosure risk metrics for de-identified releases."""
