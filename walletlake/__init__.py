"""Daily customer records and marketing analytics for an e-wallet, built on Spark."""

__version__ = "0.1.0"
