"""Spark ML models trained on ledger data."""
