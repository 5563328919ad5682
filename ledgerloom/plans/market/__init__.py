"""Queries over quotes and valuation."""
