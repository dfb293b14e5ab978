"""Queries on manual entries, edits and the stored ledger."""
