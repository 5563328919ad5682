"""Screens, peer comparisons and backtests."""
