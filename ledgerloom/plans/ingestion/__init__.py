"""Queries over landed files and quote responses."""
