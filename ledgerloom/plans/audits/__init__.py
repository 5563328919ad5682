"""Queries that audit the filings, labelling rules and data sources."""
