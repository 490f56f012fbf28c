"""Analyses of the spend graph and of the payment graph between addresses."""
