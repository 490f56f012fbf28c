"""Batch jobs that load, follow, repair, look up and export the ledger."""
