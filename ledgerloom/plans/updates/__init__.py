"""Queries that merge late-arriving data into stored tables."""
