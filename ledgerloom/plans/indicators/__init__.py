"""Queries for each family of indicators."""
