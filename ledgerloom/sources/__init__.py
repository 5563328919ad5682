"""Readers and writers: input tables, landed files, stored tables and CSV reports."""
