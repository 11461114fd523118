"""A PySpark e-commerce data warehouse that loads CSV drops into bronze, silver and gold tables."""

__version__ = "0.1.0"
