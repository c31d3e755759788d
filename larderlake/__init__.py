"""A bronze, silver and gold data lake for a grocery delivery business, built on PySpark."""

__version__ = "0.1.0"
