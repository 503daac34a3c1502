"""Approximate counts, quantiles, heavy hitters and samples of the snapshot."""
