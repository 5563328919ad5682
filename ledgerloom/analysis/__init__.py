"""Audits and research built on the cleaned tables. Every function maps DataFrames to a DataFrame."""
