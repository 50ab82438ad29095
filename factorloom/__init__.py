"""Multi-factor research on exchange-traded funds with Spark, from raw price bars to backtests."""

__version__ = "0.1.0"
