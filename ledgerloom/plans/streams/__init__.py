"""Queries that read the tables as streams."""
