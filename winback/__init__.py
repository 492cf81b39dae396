"""Cart-retention analytics for an online shop, built on Apache Spark."""

__version__ = "0.1.0"
