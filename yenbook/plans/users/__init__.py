"""Queries on the user table."""
