"""Queries on quotes, rate tables and revaluation."""
