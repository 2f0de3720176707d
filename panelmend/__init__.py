"""Clean and classify panel data on Spark: tables in which each entity is observed over time."""

__version__ = "0.1.0"
