"""Queries that train and apply machine learning models."""
