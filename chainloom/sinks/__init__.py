"""Sinks that export the ledger to relational databases."""
