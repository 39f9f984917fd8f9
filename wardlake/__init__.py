"""Medallion ETL, data quality checks and analytics for clinic records on Apache Spark."""

__version__ = "0.1.0"
