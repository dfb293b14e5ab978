"""Approximate aggregations and ML models built on the ledger."""
