"""A Spark data lake for an energy retailer: from CSV extracts to reports and a warehouse."""

__version__ = "0.1.0"
