"""A PySpark e-commerce data warehouse that builds daily marts and reports from CSV exports."""

__version__ = "0.1.0"
