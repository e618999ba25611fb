"""Load, clean, measure and report on creator marketing campaigns with Apache Spark."""

__version__ = "0.1.0"
