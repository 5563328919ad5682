"""Queries that build, publish and audit the panel, snapshot and quality reports."""
