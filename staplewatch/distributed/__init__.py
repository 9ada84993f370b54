"""Exact ranks, medians and regressions that stay distributed under heavy data skew."""
