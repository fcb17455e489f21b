"""Turn messy regional order uploads into validated, queryable tables with Apache Spark."""

__version__ = "0.1.0"
