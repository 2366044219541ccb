"""Reusable DataFrame operators: ordered sums, quantiles, binning, metrics."""
