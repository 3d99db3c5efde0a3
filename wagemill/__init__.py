"""Job-market analytics, salary modelling and drift monitoring on Apache Spark."""

__version__ = "0.1.0"
