"""PySpark jobs that turn credit-bureau files and screening responses into curated lake tables."""

__version__ = "0.2.0"
