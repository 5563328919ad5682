"""Lazy DataFrame transformations that build the panel, snapshot and quality report from the raw tables."""
