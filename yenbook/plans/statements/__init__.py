"""Queries on CSV statements and staging."""
