"""Queries that clean, label and aggregate financial statements."""
