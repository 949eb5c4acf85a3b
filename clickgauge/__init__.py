"""Click-through and A/B-test analytics on Apache Spark."""

__version__ = "0.1.0"
