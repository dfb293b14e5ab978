"""Audit queries that detect bookkeeping errors."""
