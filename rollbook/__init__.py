"""Headcount data warehouse and policy impact analysis for higher education, built on Spark."""

__version__ = "0.1.0"
