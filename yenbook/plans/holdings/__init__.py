"""Queries on balances, transfers and crypto cost basis."""
