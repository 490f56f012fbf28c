"""Load, incrementally update and analyse UTXO blockchain tables with Spark."""

__version__ = "0.1.0"
